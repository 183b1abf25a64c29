"""Scoring jobs: apply the saved model to a batch and publish one verdict per email.

Features of a scoring batch are pooled within that batch only.  The verdict of
an email is the one of its account with the largest account_id, taken with a
``max_by`` aggregate so that a mailbox holding many accounts is reduced
map-side rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import verdict_text
from fraudscope.model import forest
from fraudscope.operators import features as feats
from fraudscope.plans import verdict_store
from fraudscope.schema import EMAIL

VERDICT_SCHEMA = "customerEmail string, verdict string"


def predict_accounts(model, records: DataFrame) -> DataFrame:
    """account_id, email, fraud probability and class for every record with an email.

    A label column, if the batch has one, plays no part.
    """
    matrix = feats.feature_matrix(records.drop("fraudulent"), with_label=False)
    return forest.predict(model, matrix, keep=["account_id", EMAIL])


def label_predictions(predictions: DataFrame) -> DataFrame:
    """account_id, email, predicted class and its verdict text."""
    return predictions.select(
        "account_id", EMAIL, "prediction", verdict_text("prediction").alias("verdict")
    )


def verdict_per_email(labelled: DataFrame) -> DataFrame:
    """One verdict per exact email: that of its account with the largest account_id."""
    return labelled.groupBy(EMAIL).agg(F.max_by("verdict", "account_id").alias("verdict"))


def write_predictions(verdicts: DataFrame, out_dir: str) -> DataFrame:
    """Writes (customerEmail, verdict) as JSON Lines to ``out_dir``, replacing earlier
    output, and returns the rows read back."""
    verdicts.select(EMAIL, "verdict").write.mode("overwrite").json(out_dir)
    return verdicts.sparkSession.read.schema(VERDICT_SCHEMA).json(out_dir)


def score_job(model, records: DataFrame, out_dir: str) -> DataFrame:
    """Scores a batch with ``model`` and writes one verdict per email to ``out_dir``."""
    verdicts = verdict_per_email(label_predictions(predict_accounts(model, records)))
    return write_predictions(verdicts, out_dir)


def scoring_run(model, records: DataFrame, table_root: str, out_dir: str, model_name: str) -> DataFrame:
    """Scores a batch, merges its verdicts into the stored current table and compares before and after.

    The run counts as newer than every run in the table.  Returns customerEmail,
    previous_verdict (NULL for a new email), verdict and in_batch for each email.
    """
    spark = records.sparkSession
    before = verdict_store.read_current(spark, table_root)
    latest = before.agg(F.max("scored_at")).first()[0]
    now = F.current_timestamp() if latest is None else F.greatest(F.current_timestamp(), F.lit(latest) + F.expr("INTERVAL 1 SECOND"))
    scored_at = F.lit(spark.range(1).select(now).first()[0])
    run = score_job(model, records, out_dir).select("*", F.lit(model_name).alias("model_name"), scored_at.alias("scored_at"))
    verdict_store.merge_batch(run, table_root)
    after = verdict_store.read_current(spark, table_root)
    return after.join(before.select(EMAIL, F.col("verdict").alias("previous_verdict")), EMAIL, "left").select(
        EMAIL, "previous_verdict", "verdict", (F.col("scored_at") == scored_at).alias("in_batch")
    )
