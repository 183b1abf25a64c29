"""Structured Streaming jobs over the delivery feed and the verdict runs.

Each job reads a stream with ``readStream`` and handles every micro-batch in
``foreachBatch``.  What outlives a batch is kept in a ``KeyedStore``: the messages
handled so far, sums per email, hourly counts, the first holders of each identifier
value.  A batch reads and rewrites only the parts that its own keys fall in, and all of
its changes count from one commit on.  A batch that is run again after a failure is
therefore taken in once, and so is a message that a new stream delivers again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import verdict_text
from fraudscope.model import forest
from fraudscope.operators import features as feats
from fraudscope.operators.delivery import MESSAGE_COUNTS, hour_of, message_counts
from fraudscope.operators.identifiers import identifier_values
from fraudscope.plans import verdict_store
from fraudscope.schema import EMAIL, RECORD_BODY_TYPE
from fraudscope.sources import feed as feed_source
from fraudscope.sources.keyed_store import KeyedStore, StoredTable, stream_identity

FEED_SCHEMA = (
    "line_id bigint, source_file string, line string, sent_at timestamp, received_at timestamp"
)
VERDICT_RUN_SCHEMA = "customerEmail string, verdict string, model_name string, scored_at timestamp"

#: Takes in what has arrived and ends.  With {"processingTime": "1 minute"}, say, a job runs until it is stopped.
ARRIVED = {"availableNow": True}

HANDLED = StoredTable("handled", "line_id bigint", ("line_id",))
RECORDS = StoredTable("records", "line_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_BODY_TYPE.fields))
QUARANTINE = StoredTable("quarantine", "line_id bigint, source_file string, line string, reason string")


#: Messages of a batch that one task takes.
MESSAGES_PER_TASK = 1000


def _persist(table: DataFrame, messages: int) -> DataFrame:
    """Persists a table of a batch in as many partitions as its ``messages`` need.

    A persisted table keeps all partitions of the shuffle it came from, mostly empty ones in a
    small batch, and each later step would run a task for every one.
    """
    return table.coalesce(max(1, math.ceil(messages / MESSAGES_PER_TASK))).persist(StorageLevel.MEMORY_AND_DISK)


def _stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing_dir)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivery rows from Parquet files landing in ``landing_dir``.

    A batch takes in all files that have arrived since the last one, or the oldest
    ``files_per_batch`` of them.
    """
    return _stream(spark, landing_dir, FEED_SCHEMA, files_per_batch)


def verdict_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Verdict rows from Parquet files in ``landing_dir``, in batches like those of ``feed_stream``."""
    return _stream(spark, landing_dir, VERDICT_RUN_SCHEMA, files_per_batch)


def _run(stream: DataFrame, root: str, checkpoint: str, trigger: dict, handle: Callable[[KeyedStore, DataFrame], None]) -> KeyedStore:
    """Lets ``handle`` change the store for each batch, which is committed with the batch's number."""
    store = KeyedStore(stream.sparkSession, root)

    def take_in(rows: DataFrame, batch: int) -> None:
        identity = stream_identity(store.spark, checkpoint)
        if store.begin(identity, batch):
            handle(store, rows)
            store.commit(identity, batch)

    query = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    store.reload()
    return store


def _ingesting(handle: Callable[[KeyedStore, DataFrame, DataFrame], None]) -> Callable[[KeyedStore, DataFrame], None]:
    """Takes in a batch's new messages, then calls ``handle`` with the store, the deliveries and these messages."""

    def ingest(store: KeyedStore, rows: DataFrame) -> None:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        messages = feed_source.messages(rows)
        new = messages.join(store.read(HANDLED, near=rows), "line_id", "left_anti")
        classified = _persist(feed_source.classify(new), rows.count())
        try:
            store.append(RECORDS, feed_source.typed_records(classified))
            store.append(QUARANTINE, feed_source.quarantine(classified))
            handle(store, rows, classified)
            store.merge(HANDLED, classified.select("line_id"))
        finally:
            classified.unpersist()
            rows.unpersist()

    return ingest


def stream_ingest_feed(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict = ARRIVED) -> DataFrame:
    """Ingests the feed stream into ``out_dir``; returns the record table so far."""
    return _run(stream, out_dir, checkpoint, trigger, _ingesting(lambda *_: None)).read(RECORDS)


# Pooled features.  Sums per email add up over batches; the values already counted as
# distinct are kept by themselves, so that a busy mailbox spreads over all buckets.

VALUE_KEYS = (EMAIL, "kind", "value")
VALUES = StoredTable("values", f"{EMAIL} string, kind int, value string", VALUE_KEYS)


def _sums_table() -> StoredTable:
    names = ["EmailCount", "TotalOrders", "_o_amount_n", "FailedOrders", "UniqueShippingAddresses", "UniquePaymentMethodTypes"]
    names += ["NumberOfUniquePaymentMethods", "PaymentRegistrationFailures", "NumberOfTransactions", "_t_amount_n", "NumberOfFailedTransactions"]
    amounts, flags = ["_o_amount", "_t_amount"], list(feats.PAYMENT_TYPE_FLAGS)
    kinds = {**dict.fromkeys(names, "bigint"), **dict.fromkeys(amounts, "double"), **dict.fromkeys(flags, "int")}

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy(EMAIL).agg(*((F.max if name in flags else F.sum)(name).alias(name) for name in kinds))

    return StoredTable("sums", f"{EMAIL} string, " + ", ".join(f"{name} {kind}" for name, kind in kinds.items()), (EMAIL,), added)


SUMS = _sums_table()


def _pool(store: KeyedStore, records: DataFrame, messages: int) -> None:
    """Adds the new records of a batch of ``messages`` to the sums of their emails."""
    values = _persist(feats.pooled_values(records), messages)
    try:
        valued = values.where(F.col("value").isNotNull()).select(*VALUE_KEYS)
        known = store.read(VALUES, near=valued).withColumn("known", F.lit(True))
        # A value that was counted before is null from now on, but its row still adds up.
        fresh = values.join(known, list(VALUE_KEYS), "left").withColumn("value", F.when(F.col("known").isNull(), F.col("value")))
        store.merge(SUMS, feats.pooled_sums(fresh))
        store.merge(VALUES, fresh.where(F.col("value").isNotNull()))
    finally:
        values.unpersist()


def stream_email_features(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict = ARRIVED) -> DataFrame:
    """Keeps per-email pooled features current; returns the feature table."""

    def handle(store: KeyedStore, rows: DataFrame, classified: DataFrame) -> None:
        _pool(store, _as_account_records(feed_source.typed_records(classified)), classified.count())

    return feats.features_of_sums(_run(stream, out_dir, checkpoint, trigger, _ingesting(handle)).read(SUMS))


def _as_account_records(records: DataFrame) -> DataFrame:
    """Ingested records keyed by line_id, in the shape the feature code expects."""
    return records.withColumnRenamed("line_id", "account_id")


def _added_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour").agg(*(F.sum(name).alias(name) for name in MESSAGE_COUNTS))


HOURS = StoredTable("hours", "hour timestamp, " + ", ".join(f"{name} bigint" for name in MESSAGE_COUNTS), ("hour",), _added_hours)


def stream_feed_hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict = ARRIVED) -> DataFrame:
    """Per hour of sending: deliveries, messages by status and late arrivals.

    Deliveries that a new stream reads again count as deliveries again, but not as messages.
    """

    def handle(store: KeyedStore, rows: DataFrame, classified: DataFrame) -> None:
        # Deliveries of messages that are known already count, too.
        deliveries = rows.groupBy(hour_of("sent_at").alias("hour")).agg(F.count(F.lit(1)).alias("n_rows"))
        counts = deliveries.join(message_counts(classified).drop("n_rows"), "hour", "left")
        store.merge(HOURS, counts.na.fill(0))

    return _run(stream, out_dir, checkpoint, trigger, _ingesting(handle)).read(HOURS)


HOLDER_KEYS = ("identifier", "value")
ALERTS = StoredTable("alerts", "identifier string, value string, first_line_id bigint, line_id bigint, received_at timestamp")


def _two_earliest(holders: DataFrame) -> DataFrame:
    """The two earliest holders of each (identifier, value); the rank filter lets
    Spark keep two rows per key in each partition before shuffling."""
    w = Window.partitionBy(*HOLDER_KEYS).orderBy("batch", "received_at", "line_id")
    return holders.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2).drop("_r")


HOLDERS = StoredTable("holders", "identifier string, value string, received_at timestamp, line_id bigint, batch bigint", HOLDER_KEYS, _two_earliest)


def stream_shared_identifier_alerts(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict = ARRIVED) -> DataFrame:
    """One alert per identifier value, written by the batch that brings its second holder."""

    def handle(store: KeyedStore, rows: DataFrame, classified: DataFrame) -> None:
        new = feed_source.typed_records(classified, keep=["line_id", "first_received_at"])
        holders = identifier_values(_as_account_records(new)).where(F.col("value").isNotNull())
        arrivals = new.select(F.col("line_id").alias("account_id"), F.col("first_received_at").alias("received_at"))
        # Earlier batches rank first, whatever their messages' times.
        fresh = holders.join(arrivals, "account_id").select(
            *HOLDER_KEYS, "received_at", F.col("account_id").alias("line_id"), F.lit(store.commit_number).cast("bigint").alias("batch")
        )
        fresh = _persist(_two_earliest(fresh), classified.count())
        try:
            store.merge(HOLDERS, fresh)
            w = Window.partitionBy(*HOLDER_KEYS).orderBy("batch", "received_at", "line_id")
            met = store.read(HOLDERS, near=fresh).withColumns({"first_line_id": F.lag("line_id").over(w)})
            second = (F.col("batch") == store.commit_number) & F.col("first_line_id").isNotNull()
            store.append(ALERTS, met.where(second))
        finally:
            fresh.unpersist()

    return _run(stream, out_dir, checkpoint, trigger, _ingesting(handle)).read(ALERTS)


def stream_verdict_upsert(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict = ARRIVED) -> DataFrame:
    """Merges each arriving batch of verdicts into the stored current table."""

    def handle(store: KeyedStore, rows: DataFrame) -> None:
        store.merge(verdict_store.CURRENT, rows)

    return _run(stream, table_dir, checkpoint, trigger, handle).read(verdict_store.CURRENT)


ADDRESS, ARRIVAL = "customerBillingAddress", ("first_received_at", "account_id")


def _latest_messages(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(EMAIL).agg(F.max(F.struct(*ARRIVAL, ADDRESS)).alias("_m"))
    return latest.select(EMAIL, "_m.*")


def _address_holders(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ADDRESS).agg(F.sum("holders").alias("holders"), F.min_by(EMAIL, "since").alias(EMAIL), F.min("since").alias("since"))


LATEST = StoredTable("latest", f"{EMAIL} string, first_received_at timestamp, account_id bigint, {ADDRESS} string", (EMAIL,), _latest_messages)
#: How many records hold each address, and the email of one from the earliest batch.
ADDRESSES = StoredTable("addresses", f"{ADDRESS} string, holders bigint, {EMAIL} string, since bigint", (ADDRESS,), _address_holders)
VERDICTS = StoredTable(
    "verdicts", f"{EMAIL} string, verdict string, scored bigint", (EMAIL,), lambda rows: rows.groupBy(EMAIL).agg(F.max_by("verdict", "scored").alias("verdict"), F.max("scored").alias("scored"))
)


def stream_score_feed(stream: DataFrame, model_path: str, out_dir: str, checkpoint: str, trigger: dict = ARRIVED) -> DataFrame:
    """Scores records as they arrive; keeps the verdict of each email's latest message.

    The model is loaded once per run.  A batch rescores the emails it touches and those whose
    billing address it makes shared.
    """
    model = forest.load(model_path)

    def handle(store: KeyedStore, rows: DataFrame, classified: DataFrame) -> None:
        new = _as_account_records(feed_source.typed_records(classified, keep=["line_id", "first_received_at"]))
        new = new.withColumns({EMAIL: F.col(f"customer.{EMAIL}"), ADDRESS: F.col(f"customer.{ADDRESS}")})
        emailed, at = new.where(F.col(EMAIL).isNotNull()), F.lit(store.commit_number).cast("bigint")
        messages = classified.count()
        _pool(store, new.drop(EMAIL, ADDRESS), messages)
        store.merge(LATEST, emailed)
        addressed = new.where(F.col(ADDRESS).isNotNull()).select(ADDRESS, EMAIL, F.lit(1).cast("bigint").alias("holders"), at.alias("since"))
        store.merge(ADDRESSES, addressed)

        # Until this batch an address that it makes shared had one holder.
        shared = store.read(ADDRESSES, near=addressed).where("holders > 1").join(addressed.select(ADDRESS), ADDRESS, "left_semi")
        touched = emailed.select(EMAIL).unionByName(shared.where(F.col(EMAIL).isNotNull()).select(EMAIL)).distinct()
        touched = _persist(touched, messages)
        try:
            latest = _persist(store.read(LATEST, near=touched).join(touched, EMAIL, "left_semi"), messages)
            holders = store.read(ADDRESSES, near=latest.where(F.col(ADDRESS).isNotNull())).select(ADDRESS, "holders")
            matrix = (
                latest.join(holders, ADDRESS, "left")
                .withColumn("IsBillingAddressShared", F.coalesce((F.col("holders") > 1).cast("int"), F.lit(0)))
                .join(feats.features_of_sums(store.read(SUMS, near=touched)), EMAIL)
            )
            scored = forest.predict(model, matrix, keep=[EMAIL])
            store.merge(VERDICTS, scored.select(EMAIL, verdict_text("prediction").alias("verdict"), at.alias("scored")))
            latest.unpersist()
        finally:
            touched.unpersist()

    return _run(stream, out_dir, checkpoint, trigger, _ingesting(handle)).read(VERDICTS).select(EMAIL, "verdict")
