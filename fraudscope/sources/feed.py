"""Ingestion of delivered JSON lines into typed account records.

A delivery row is ``(line_id, source_file, line, sent_at, received_at)``.
Rows sharing a line_id are one message delivered more than once; every step
here first reduces the feed to one row per message, so a redelivery never
yields a second record.  Each message is then *blank* (nothing but white
space), *invalid* (quarantined with a reason) or a *record*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import nan_to_null, trim_space
from fraudscope.functions.jsonlines import line_problem
from fraudscope.schema import RECORD_BODY_TYPE

RECORD_FIELDS = ["customer", "orders", "paymentMethods", "transactions", "fraudulent"]


def messages(feed: DataFrame) -> DataFrame:
    """One row per line_id: its file, text, send time, first and last arrival, deliveries.

    Copies of a message carry the same text and send time, so ``min`` simply
    picks them deterministically.
    """
    return feed.groupBy("line_id").agg(
        F.min("source_file").alias("source_file"),
        F.min("line").alias("line"),
        F.min("sent_at").alias("sent_at"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def classify(msgs: DataFrame) -> DataFrame:
    """Adds ``text`` (trimmed line), ``status`` and ``reason`` to one-row-per-message input.

    The validator runs only on non-blank lines.
    """
    trimmed = msgs.withColumn("text", trim_space("line"))
    blank = trimmed.where(F.length("text") == 0).withColumns(
        {"status": F.lit("blank"), "reason": F.lit(None).cast("string")}
    )
    checked = trimmed.where(F.length("text") > 0).withColumn("reason", line_problem(F.col("text")))
    checked = checked.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("record")).otherwise(F.lit("invalid"))
    )
    return blank.unionByName(checked)


def _amounts_nan_to_null(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "orders": F.transform(
                "orders", lambda o: o.withField("orderAmount", nan_to_null(o["orderAmount"]))
            ),
            "transactions": F.transform(
                "transactions",
                lambda t: t.withField("transactionAmount", nan_to_null(t["transactionAmount"])),
            ),
        }
    )


def parse_record(text: Column | str) -> Column:
    """Types a validated line with the declared record schema."""
    return F.from_json(text, RECORD_BODY_TYPE)


def typed_records(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The valid messages as typed records: ``keep`` columns, then the record fields."""
    keep = keep or ["line_id"]
    parsed = classified.where(F.col("status") == "record").select(
        *keep, parse_record("text").alias("_r")
    )
    return _amounts_nan_to_null(parsed.select(*keep, *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS]))


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid messages: line_id, source_file, trimmed text and the first problem."""
    return classified.where(F.col("status") == "invalid").select(
        "line_id", "source_file", F.col("text").alias("line"), "reason"
    )


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) for a delivery table; each line_id counted once."""
    classified = classify(messages(feed))
    return typed_records(classified), quarantine(classified)


def strict_file_read(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reads delivered files strictly: a file with any malformed line is rejected whole.

    Returns ``(records, rejected)``: records of the accepted files with their
    source_file and line_id, and every malformed line of the rejected files
    with its reason.
    """
    classified = classify(messages(feed))
    bad_files = classified.where(F.col("status") == "invalid").select("source_file").distinct()
    accepted = classified.join(bad_files, "source_file", "left_anti")
    records = typed_records(accepted, keep=["source_file", "line_id"])
    rejected = quarantine(classified.join(bad_files, "source_file", "left_semi"))
    return records, rejected


def file_acceptance(feed: DataFrame) -> DataFrame:
    """Per delivered file its messages, blank and malformed lines, records, and whether strict reading accepts it."""
    counted = classify(messages(feed)).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_messages"),
        *(F.count_if(F.col("status") == status).alias(name) for name, status in (("n_blank", "blank"), ("n_malformed", "invalid"), ("n_records", "record"))),
    )
    return counted.withColumn("accepted", F.col("n_malformed") == 0)


def lines_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of JSON Lines files: line_id, source_file and line.

    ``line_id`` is (source_file, position in the file from 0).  It is the same in
    every read, however Spark splits the files, and sorts lines by file name and
    position.  In a folder partitioned by ``source_file`` that column names the
    file, elsewhere its path does.
    """
    read = spark.read.option("lineSep", "\n").text(folder)
    name = F.col("source_file").cast("string") if "source_file" in read.columns else F.col("_metadata.file_path")
    lines = read.select(
        name.alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read"),
        F.col("value").alias("line"),
    )
    # Numbers rise by one within a block, so a block needs only its first number and the lines before it.
    blocks = lines.groupBy("_path", "_block").agg(F.min("_read").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("_path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(shifts, ["_path", "_block"]).select(
        F.struct("source_file", (F.col("_read") + F.col("_shift")).alias("position")).alias("line_id"), "source_file", "line"
    )


def account_records_from_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(records, malformed lines) of JSON Lines files; a record's account_id is its line_id."""
    classified = classify(lines_from_files(spark, folder))
    return typed_records(classified).withColumnRenamed("line_id", "account_id"), quarantine(classified)


# Reference SQL (DuckDB) for the parts of ingestion SQL can state: message
# reductions and delivery timing.
REDELIVERED_MESSAGES_SQL = """
SELECT line_id, count(*) AS n_deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM record_feed GROUP BY line_id HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT line_id, min(source_file) AS source_file, min(sent_at) AS sent_at,
                  min(received_at) AS received_at
           FROM record_feed GROUP BY line_id)
SELECT line_id, source_file, sent_at, received_at,
       floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000)::BIGINT AS delay_seconds
FROM m WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000
"""
