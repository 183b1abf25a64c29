"""Ingestion jobs: the feed into a typed record table plus a quarantine table.

``ingest_feed`` takes the whole feed at once.  ``ingest_incrementally`` takes
it in windows of arrival time and can be stopped at any moment and restarted:

* batch ``n`` writes its records, quarantined lines and the line_ids it
  handled into folders named ``batch=n``, overwriting any partial earlier
  attempt, and only then a commit marker that tells how far arrival was read;
* a restart reads again from that arrival time on, since more messages may
  have come in the same moment or in a window that was still filling;
* a message is handled in the first batch holding one of its copies; later
  copies are dropped by an anti-join against the line_ids handled so far.

The final table is the union of committed batches, each line_id exactly once.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.sources import feed as feed_source
from fraudscope.sources import storage


def ingest_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``records`` and ``quarantine`` under ``out_dir``; returns the records."""
    spark = feed.sparkSession
    classified = feed_source.classify(feed_source.messages(feed)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        feed_source.typed_records(classified).write.mode("overwrite").parquet(
            posixpath.join(out_dir, "records")
        )
        feed_source.quarantine(classified).write.mode("overwrite").parquet(
            posixpath.join(out_dir, "quarantine")
        )
    finally:
        classified.unpersist()
    return spark.read.parquet(posixpath.join(out_dir, "records"))


def progress(spark, out_dir: str) -> tuple[int, int | None]:
    """Number of committed batches, and the arrival time (microseconds) read so far."""
    names = storage.child_names(spark, posixpath.join(out_dir, "_commits"))
    marks = [tuple(map(int, name.split("-"))) for name in names if name[:1].isdigit()]
    return len(marks), max((read_to for _, read_to in marks), default=None)


def _committed_rows(spark, out_dir: str, name: str, n_batches: int) -> DataFrame:
    return spark.read.parquet(posixpath.join(out_dir, name)).where(F.col("batch") < n_batches).drop("batch")


def ingest_batch(arrived: DataFrame, out_dir: str, read_to: int) -> None:
    """Ingests deliveries as the next batch and commits that arrival was read up to ``read_to``."""
    spark = arrived.sparkSession
    n, _ = progress(spark, out_dir)
    msgs = feed_source.messages(arrived)
    if n:
        msgs = msgs.join(_committed_rows(spark, out_dir, "handled", n), "line_id", "left_anti")
    classified = feed_source.classify(msgs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, rows in (
            ("records", feed_source.typed_records(classified)),
            ("quarantine", feed_source.quarantine(classified)),
            ("handled", classified.select("line_id")),
        ):
            rows.write.mode("overwrite").parquet(posixpath.join(out_dir, name, f"batch={n}"))
    finally:
        classified.unpersist()
    storage.touch(spark, posixpath.join(out_dir, "_commits", f"{n}-{read_to}"))


def committed_table(feed: DataFrame, out_dir: str, name: str) -> DataFrame:
    """The ``records`` or ``quarantine`` table over all committed batches."""
    n, _ = progress(feed.sparkSession, out_dir)
    if not n:
        rows = feed_source.classify(feed_source.messages(feed.limit(0)))
        return feed_source.typed_records(rows) if name == "records" else feed_source.quarantine(rows)
    return _committed_rows(feed.sparkSession, out_dir, name, n)


def ingest_incrementally(
    feed: DataFrame,
    out_dir: str,
    window_seconds: int = 7 * 86_400,
    max_windows: int | None = None,
) -> DataFrame:
    """Ingests the feed window by window, going on where the last committed batch ended.

    ``max_windows`` stops after that many windows in this run (a planned stop);
    calling again continues.  Returns the record table of all committed batches.
    """
    micros = window_seconds * 1_000_000
    _, read_to = progress(feed.sparkSession, out_dir)
    waiting = feed if read_to is None else feed.where(F.col("received_at") >= F.timestamp_micros(F.lit(read_to)))
    lowest, highest = waiting.agg(*(F.unix_micros(f("received_at")) for f in (F.min, F.max))).first()
    windows = range(lowest // micros, highest // micros + 1) if lowest is not None else range(0)
    for k in windows[:max_windows]:
        end = (k + 1) * micros
        arrived = waiting.where(
            (F.col("received_at") >= F.timestamp_micros(F.lit(k * micros))) & (F.col("received_at") < F.timestamp_micros(F.lit(end)))
        )
        # A window is complete only once something has arrived after it.
        ingest_batch(arrived, out_dir, min(end - 1, highest))
    return committed_table(feed, out_dir, "records")
