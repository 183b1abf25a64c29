"""Delivery reports on the feed: redelivered and late messages, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.sources.feed import messages

LATE_AFTER_SECONDS = 3600
HOUR_MICROS = 3_600_000_000
MESSAGE_COUNTS = ["n_rows", "n_messages", "n_blank", "n_invalid", "n_records", "n_late"]


def redelivered_messages(feed: DataFrame) -> DataFrame:
    """line_ids delivered two or more times, with the span of their arrivals."""
    return (
        messages(feed)
        .where(F.col("n_deliveries") >= 2)
        .select("line_id", "n_deliveries", "first_received_at", "last_received_at")
    )


def _delay_micros(msgs: DataFrame) -> F.Column:
    return F.unix_micros("first_received_at") - F.unix_micros("sent_at")


def late_messages(feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages whose first arrival came more than ``late_after_seconds`` after sending."""
    msgs = messages(feed)
    delay = _delay_micros(msgs)
    return msgs.where(delay > late_after_seconds * 1_000_000).select(
        "line_id",
        "source_file",
        "sent_at",
        F.col("first_received_at").alias("received_at"),
        F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def hour_of(time: str) -> F.Column:
    """The start of a time's UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / HOUR_MICROS).cast("bigint") * HOUR_MICROS)


def message_counts(classified: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC hour of sending: deliveries, messages, blank, invalid, records and late ones."""
    late = _delay_micros(classified) > late_after_seconds * 1_000_000
    return classified.groupBy(hour_of("sent_at").alias("hour")).agg(
        F.sum("n_deliveries").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        *(F.count_if(F.col("status") == status).alias(name) for name, status in (("n_blank", "blank"), ("n_invalid", "invalid"), ("n_records", "record"))),
        F.count_if(late).alias("n_late"),
    )
