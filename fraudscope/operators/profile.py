"""Profiling and statistics of the flat tables and the feature matrix.

Everything is an aggregation.  Exact quartiles avoid Spark's ``percentile``
aggregate, which holds every distinct value of a group in one buffer: the
values are instead counted, and the distinct ones ranked with a
range-partitioned sort.  The ``approx_`` variants use ``percentile_approx`` (a mergeable sketch) for very large inputs.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import ratio_or_null
from fraudscope.model.prepare import exact_rank, labelled
from fraudscope.operators import flatten
from fraudscope.operators.features import FEATURE_MATRIX_SQL, SCORING_FEATURE_MATRIX_SQL
from fraudscope.schema import FEATURE_TYPES, FEATURES, LABEL

DESCRIBED = [LABEL] + FEATURES
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
BOX_FEATURES = [
    "TotalOrders",
    "AverageOrderAmount",
    "UniqueShippingAddresses",
    "NumberOfUniquePaymentMethods",
    "NumberOfTransactions",
    "AverageTransactionAmount",
    "NumberOfFailedTransactions",
    "FailedTransactionFraction",
]
# Relative rank error of the approximate quartiles: 1 / accuracy.
APPROX_ACCURACY = 1000


def _size0(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c)).cast("bigint")


def table_shapes(records: DataFrame) -> DataFrame:
    """Rows and columns of the four flat tables, counted in one pass over the records."""
    counts = records.agg(
        F.sum(_size0("orders")).alias("Orders"),
        F.sum(_size0("paymentMethods")).alias("Payment_Methods"),
        F.sum(_size0("transactions")).alias("Transactions"),
        F.count(F.lit(1)).alias("Customers"),
    )
    widths = {
        "Orders": len(flatten.ORDER_COLUMNS),
        "Payment_Methods": len(flatten.PAYMENT_METHOD_COLUMNS),
        "Transactions": len(flatten.TRANSACTION_COLUMNS),
        "Customers": len(flatten.CUSTOMER_COLUMNS),
    }
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("table_name"),
                        F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias("n_rows"),
                        F.lit(w).alias("n_columns"),
                    )
                    for t, w in widths.items()
                ]
            )
        ).alias("s")
    ).select("s.*")


def _missing(df: DataFrame, c: str) -> Column:
    cond = F.col(c).isNull()
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    return F.count_if(cond).alias(c)


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """column_name, Spark SQL type and missing count (NULL, or NaN for doubles) per column."""
    columns = columns or df.columns
    counts = df.agg(*[_missing(df, c) for c in columns])
    types = {c: df.schema[c].dataType.simpleString() for c in columns}
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("data_type"),
                        F.col(f"`{c}`").cast("bigint").alias("missing"),
                    )
                    for c in columns
                ]
            )
        ).alias("s")
    ).select("s.*")


def schema_report(records: DataFrame) -> DataFrame:
    """Column profiles of the four flat tables, tagged by table and stacked."""
    out = None
    for name, table in flatten.flat_tables(records).items():
        part = column_profile(table).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(pairs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """(column_name, value as text, n) for each non-NULL value of each (name, frame, column)."""
    out = None
    for name, df, col in pairs:
        part = (
            df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("column_name"), "value", "n")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _long(df: DataFrame, columns: list[str], ids: list[str]) -> DataFrame:
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ids, columns, "column_name", "value"
    )


def ranked_values(long: DataFrame, group: list[str]) -> DataFrame:
    """One row per distinct ``value`` of each group: ``n`` rows hold it, ``_rank`` rows hold less.

    Equal values are counted before they are sorted, so a value that most rows
    share weighs no more than any other.  NULLs are left out.
    """
    counts = long.where(F.col("value").isNotNull()).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    return exact_rank(counts, ["value"], group=group, weight="n")


def exact_statistics(ranked: DataFrame, group: list[str], qs: dict[str, float]) -> DataFrame:
    """count, mean, sample std, min, max and linearly interpolated quantiles of each group.

    For fraction q over the sorted values v[0..n-1]: h = q (n - 1), result
    v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]).
    """
    n, value = F.col("n"), F.col("value")
    totals = ranked.groupBy(*group).agg(
        F.sum("n").alias("count"), (F.sum(value * n) / F.sum("n")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_rank") + n > position, value))

    places = {name: F.lit(q) * (F.col("count") - 1) for name, q in qs.items()}
    # ``totals`` has one row per group.
    found = ranked.join(F.broadcast(totals), group).groupBy(*group, "count", "mean", "min", "max").agg(
        F.sum(n * (value - F.col("mean")) * (value - F.col("mean"))).alias("_squares"),
        *[at(F.floor(h)).alias(f"_{name}") for name, h in places.items()],
        *[at(F.floor(h) + 1).alias(f"_next_{name}") for name, h in places.items()],
    )
    return found.select(
        *group,
        "count",
        "mean",
        F.sqrt(F.try_divide("_squares", F.col("count") - 1)).alias("std"),
        "min",
        "max",
        *[
            (F.col(f"_{name}") + (h - F.floor(h)) * (F.coalesce(f"_next_{name}", f"_{name}") - F.col(f"_{name}"))).alias(name)
            for name, h in places.items()
        ],
    )


def approx_statistics(long: DataFrame, group: list[str], qs: dict[str, float]) -> DataFrame:
    """As ``exact_statistics`` with sketch quantiles: each a value of the column, rank error 1/accuracy."""
    return (
        long.where(F.col("value").isNotNull())
        .groupBy(*group)
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.percentile_approx("value", list(qs.values()), APPROX_ACCURACY).alias("_q"),
        )
        .select(*group, "count", "mean", "std", "min", "max", *[F.col("_q")[i].alias(k) for i, k in enumerate(qs)])
    )


DESCRIPTION = ["column_name", "count", "mean", "std", "min", *QUARTILES, "max"]


def describe_features(matrix: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of label and features."""
    ranked = ranked_values(_long(labelled(matrix), DESCRIBED, []), ["column_name"])
    return exact_statistics(ranked, ["column_name"], QUARTILES).select(DESCRIPTION)


def approx_describe_features(matrix: DataFrame) -> DataFrame:
    """As ``describe_features`` with sketch quartiles, for very large inputs."""
    return approx_statistics(_long(labelled(matrix), DESCRIBED, []), ["column_name"], QUARTILES).select(DESCRIPTION)


def correlation_matrix(matrix: DataFrame, columns: list[str] = DESCRIBED) -> DataFrame:
    """Pearson r for every ordered pair of columns, NULL where either is constant.

    MLlib computes the covariance from one distributed Gramian aggregation;
    only the 20 x 20 result reaches the driver.
    """
    rows = labelled(matrix).select(*[F.col(c).cast("double").alias(c) for c in columns])
    vectors = VectorAssembler(inputCols=columns, outputCol="_v").transform(rows).select("_v")
    r = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    # MLlib puts 1 on the diagonal even for a constant column.
    constant = rows.agg(*[(F.min(c) == F.max(c)).alias(c) for c in columns]).first()
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            v = float(r[i, j])
            cells.append((a, b, None if math.isnan(v) or constant[a] or constant[b] else max(-1.0, min(1.0, v))))
    return matrix.sparkSession.createDataFrame(cells, "x string, y string, r double")


def label_correlation_ranking(matrix: DataFrame) -> DataFrame:
    """Features ranked by |r| with the label, strongest first, NULLs last, ties by name."""
    corr = correlation_matrix(matrix).where(
        (F.col("y") == LABEL) & (F.col("x") != LABEL)
    ).select(F.col("x").alias("feature"), "r", F.abs("r").alias("abs_r"))
    # 19 rows: a single-partition window is the right tool here.
    w = Window.orderBy(F.desc_nulls_last("abs_r"), F.asc("feature"))
    return corr.withColumn("rank", F.row_number().over(w).cast("int"))


def class_means(matrix: DataFrame) -> DataFrame:
    """Rows and mean of each feature per label value."""
    rows = labelled(matrix)
    return rows.groupBy(F.col(LABEL).cast("int").alias(LABEL)).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).cast("double").alias(c) for c in FEATURES]
    )


BOX_KEYS = [LABEL, "feature"]
BOX_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _box_values(matrix: DataFrame) -> DataFrame:
    rows = labelled(matrix).withColumn(LABEL, F.col(LABEL).cast("int"))
    return _long(rows, BOX_FEATURES, [LABEL]).withColumnRenamed("column_name", "feature")


def _boxes(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outliers of ``values`` (each held by ``n`` rows) around the given quartiles."""
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("value") < F.col("q1") - reach, F.col("value") > F.col("q3") + reach
    # At most two labels times eight features: a bounded table, safe to broadcast.
    joined = values.join(F.broadcast(quartiles.select(*BOX_KEYS, *BOX_QUARTILES)), BOX_KEYS)
    return joined.groupBy(*BOX_KEYS, *BOX_QUARTILES).agg(
        F.min(F.when(~low, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(~high, F.col("value"))).alias("upper_whisker"),
        F.sum(F.when(low | high, F.col("n")).otherwise(0)).alias("n_outliers"),
    )


def class_box_stats(matrix: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of eight features per label."""
    ranked = ranked_values(_box_values(matrix), BOX_KEYS)
    return _boxes(ranked, exact_statistics(ranked, BOX_KEYS, BOX_QUARTILES))


def approx_class_box_stats(matrix: DataFrame) -> DataFrame:
    """As ``class_box_stats`` with sketch quartiles; whiskers and outliers are exact for them."""
    values = _box_values(matrix)
    return _boxes(values.withColumn("n", F.lit(1)), approx_statistics(values, BOX_KEYS, BOX_QUARTILES))


def batch_feature_comparison(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per feature: means and population deviations in both batches and the mean shift."""

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        long = _long(df, FEATURES, ["account_id"])
        return long.groupBy(F.col("column_name").alias("feature")).agg(
            F.avg("value").alias(f"{prefix}_mean"), F.stddev_pop("value").alias(f"{prefix}_std")
        )

    joined = stats(training, "training").join(stats(scoring, "scoring"), "feature", "full")
    return joined.select(
        "feature",
        "training_mean",
        "scoring_mean",
        "training_std",
        "scoring_std",
        ratio_or_null(F.col("scoring_mean") - F.col("training_mean"), "training_std").alias(
            "mean_shift"
        ),
    )


def heavy_emails(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Emails held by at least ``share`` of all records, with their counts.

    Counting is a partial aggregation, so even a mailbox with a third of all
    records costs one row per partition in the shuffle; the counts are exact,
    which meets any error bound asked of them.
    """
    n = records.count()
    email = F.col("customer.customerEmail")
    return (
        records.where(email.isNotNull())
        .groupBy(email.alias("customerEmail"))
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .where(F.col("approx_count") >= F.lit(share * n))
    )


# Reference SQL (DuckDB).  The feature matrix is the one of ``features``.
def _fm_cte() -> str:
    return f"WITH fm AS ({FEATURE_MATRIX_SQL}), lab AS (SELECT * FROM fm WHERE fraudulent IS NOT NULL)"


def _long_sql(source: str, columns: list[str], ids: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {ids}, '{c}' AS column_name, {c}::DOUBLE AS value FROM {source}" for c in columns
    )


TABLE_SHAPES_SQL = """
SELECT 'Orders' AS table_name, coalesce(sum(len(orders)), 0)::BIGINT AS n_rows, 6 AS n_columns FROM account_records
UNION ALL SELECT 'Payment_Methods', coalesce(sum(len(paymentMethods)), 0)::BIGINT, 7 FROM account_records
UNION ALL SELECT 'Transactions', coalesce(sum(len(transactions)), 0)::BIGINT, 7 FROM account_records
UNION ALL SELECT 'Customers', count(*), 7 FROM account_records
"""

COLUMN_SUMMARY_SQL = _fm_cte() + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''})::BIGINT AS missing FROM fm"
    for c, t in [("fraudulent", "int")] + [(f, FEATURE_TYPES[f]) for f in FEATURES]
)

VALUE_COUNTS_SQL = _fm_cte() + """
SELECT 'IsBillingAddressShared' AS column_name, IsBillingAddressShared::VARCHAR AS value, count(*) AS n
FROM fm GROUP BY 2
UNION ALL
SELECT 'orderState', x.orderState, count(*) FROM (SELECT unnest(orders) AS x FROM account_records)
WHERE x.orderState IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'paymentMethodType', x.paymentMethodType, count(*)
FROM (SELECT unnest(paymentMethods) AS x FROM account_records)
WHERE x.paymentMethodType IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'fraudulent', CASE WHEN fraudulent THEN 'true' ELSE 'false' END, count(*)
FROM account_records WHERE fraudulent IS NOT NULL GROUP BY 2
"""

DESCRIBE_FEATURES_SQL = _fm_cte() + f"""
, long AS ({_long_sql('lab', DESCRIBED, 'account_id')})
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY column_name
"""

CORRELATION_MATRIX_SQL = _fm_cte() + f"""
, long AS ({_long_sql('lab', DESCRIBED, 'account_id')}),
pairs AS (SELECT a.column_name AS x, b.column_name AS y, a.value AS xv, b.value AS yv
          FROM long a JOIN long b USING (account_id))
SELECT x, y, CASE WHEN stddev_pop(xv) = 0 OR stddev_pop(yv) = 0 THEN NULL
                  WHEN x = y THEN 1.0
                  ELSE greatest(-1.0, least(1.0, covar_pop(xv, yv) / (stddev_pop(xv) * stddev_pop(yv)))) END AS r
FROM pairs GROUP BY x, y
"""

LABEL_CORRELATION_RANKING_SQL = _fm_cte() + f"""
, long AS ({_long_sql('lab', FEATURES, 'account_id, fraudulent::DOUBLE AS label')}),
c AS (SELECT column_name AS feature,
             CASE WHEN stddev_pop(value) = 0 OR stddev_pop(label) = 0 THEN NULL
                  ELSE greatest(-1.0, least(1.0, covar_pop(value, label) / (stddev_pop(value) * stddev_pop(label)))) END AS r
      FROM long GROUP BY column_name)
SELECT feature, r, abs(r) AS abs_r,
       (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature ASC))::INT AS rank
FROM c
"""

CLASS_MEANS_SQL = _fm_cte() + """
SELECT fraudulent, count(*) AS n, """ + ", ".join(f"avg({c})::DOUBLE AS {c}" for c in FEATURES) + """
FROM lab GROUP BY fraudulent
"""

CLASS_BOX_STATS_SQL = _fm_cte() + f"""
, long AS ({_long_sql('lab', BOX_FEATURES, 'fraudulent')}),
q AS (SELECT fraudulent, column_name AS feature, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY 1, 2),
w AS (SELECT q.fraudulent, q.feature,
             min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN long l ON q.fraudulent = l.fraudulent AND q.feature = l.column_name GROUP BY 1, 2)
SELECT q.fraudulent, q.feature, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE l.value < lower_whisker OR l.value > upper_whisker) AS n_outliers
FROM q JOIN w USING (fraudulent, feature)
JOIN long l ON q.fraudulent = l.fraudulent AND q.feature = l.column_name
GROUP BY ALL
"""

BATCH_FEATURE_COMPARISON_SQL = _fm_cte() + f"""
, sm AS ({SCORING_FEATURE_MATRIX_SQL}),
tl AS ({_long_sql('fm', FEATURES, 'account_id')}),
sl AS ({_long_sql('sm', FEATURES, 'account_id')}),
t AS (SELECT column_name AS feature, avg(value) AS training_mean, stddev_pop(value) AS training_std
      FROM tl GROUP BY 1),
s AS (SELECT column_name AS feature, avg(value) AS scoring_mean, stddev_pop(value) AS scoring_std
      FROM sl GROUP BY 1)
SELECT feature, training_mean, scoring_mean, training_std, scoring_std,
       CASE WHEN training_std = 0 THEN NULL ELSE (scoring_mean - training_mean) / training_std END AS mean_shift
FROM t JOIN s USING (feature)
"""
