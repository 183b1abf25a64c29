"""The exploratory report: what the labelled records look like and how well a model judges them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators import features, flatten, identifiers, profile
from fraudscope.plans import training
from fraudscope.schema import FEATURES


def _rows(section: str, table: DataFrame, item: F.Column | str, metrics: list[str], text: str | None = None) -> DataFrame:
    """One row per item and metric; ``text`` names a column that describes the item."""
    item = F.col(item) if isinstance(item, str) else item
    values = F.array(*(F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name in metrics))
    note = F.col(text) if text else F.lit(None)
    return table.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(values), note.cast("string").alias("text"))


def report(records: DataFrame, model, matrix_dir: str) -> DataFrame:
    """All sections stacked as (section, item, metric, value, text).

    They are the tables' shapes and columns, with each column's type as text; value counts;
    sharing of identifiers; statistics, class means and all correlations of the features; and
    the evaluation and importances of ``model``.  The feature matrix is worked out once and
    written to ``matrix_dir``, from where every section reads the columns it needs.
    """
    spark = records.sparkSession
    features.feature_matrix(records).write.parquet(matrix_dir)
    matrix = spark.read.parquet(matrix_dir)
    counted = [
        ("IsBillingAddressShared", matrix, "IsBillingAddressShared"),
        ("orderState", flatten.flatten_orders(records), "orderState"),
        ("paymentMethodType", flatten.flatten_payment_methods(records), "paymentMethodType"),
        ("fraudulent", flatten.flatten_customers(records), "fraudulent"),
    ]
    joined = lambda mark, *names: F.concat_ws(mark, *(F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in names))
    sharing = ["n_accounts", "n_values", "n_shared_values", "n_sharing_accounts", "max_group_size"]
    sections = [
        _rows("table_shapes", profile.table_shapes(records), "table_name", ["n_rows", "n_columns"]),
        _rows("schema_report", profile.schema_report(records), joined(".", "table_name", "column_name"), ["missing"], "data_type"),
        _rows("column_summary", profile.column_profile(matrix), "column_name", ["missing"], "data_type"),
        _rows("value_counts", profile.value_counts(counted), joined("=", "column_name", "value"), ["n"]),
        _rows("shared_identifiers", identifiers.shared_identifier_summary(records), "identifier", sharing),
        _rows("describe_features", profile.describe_features(matrix), "column_name", ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _rows("class_means", profile.class_means(matrix), "fraudulent", ["n", *FEATURES]),
        _rows("correlations", profile.correlation_matrix(matrix), joined(",", "x", "y"), ["r"]),
        _rows("label_correlation", profile.label_correlation_ranking(matrix), "feature", ["r", "abs_r", "rank"]),
        training.evaluation_of_matrix(matrix, model).select(
            F.lit("holdout_evaluation").alias("section"), F.lit("test").alias("item"), "metric", "value", F.lit(None).cast("string").alias("text")
        ),
        _rows("feature_importances", training.feature_importances(spark, model), "feature", ["importance", "rank"]),
    ]
    return reduce(DataFrame.unionByName, sections)
