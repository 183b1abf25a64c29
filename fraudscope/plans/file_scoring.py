"""From delivered JSON Lines files to verdicts: read, train, score and write in one job."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.model import forest
from fraudscope.plans import scoring, training
from fraudscope.schema import EMAIL
from fraudscope.sources import feed

log = logging.getLogger(__name__)

VERDICT_SCHEMA = f"{EMAIL} string, EmailCount bigint, source_file string, verdict string"


def train_and_score_files(spark: SparkSession, folder: str, model_root: str, out_dir: str, **forest_args) -> DataFrame:
    """Trains on the labelled records of the files in ``folder`` and scores all of them.

    Writes typed ``records``, ``malformed`` lines with their file, and
    ``verdicts`` under ``out_dir``, replacing earlier output.  Returns one row per
    email: its number of records, and the file and verdict of the last one.
    """
    records, malformed = feed.account_records_from_files(spark, folder)
    malformed.write.mode("overwrite").json(posixpath.join(out_dir, "malformed"))
    table = posixpath.join(out_dir, "records")
    records.write.mode("overwrite").parquet(table)
    records = spark.read.parquet(table)
    trained = training.train_job(records, model_root, **forest_args).first()
    log.info("holdout accuracy %.3f, model saved in %s", trained["test_accuracy"], trained["model_path"])
    scored = scoring.label_predictions(scoring.predict_accounts(forest.load(trained["model_path"]), records))
    verdicts = scored.groupBy(EMAIL).agg(
        F.count(F.lit(1)).alias("EmailCount"),
        F.max("account_id")["source_file"].alias("source_file"),
        F.max_by("verdict", "account_id").alias("verdict"),
    )
    written = posixpath.join(out_dir, "verdicts")
    verdicts.write.mode("overwrite").json(written)
    return spark.read.schema(VERDICT_SCHEMA).json(written)
