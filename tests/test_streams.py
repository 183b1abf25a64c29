"""Stream jobs that stop and start again end with the result of one batch run; records read from files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fraudscope.model import forest
from fraudscope.operators import features, verdicts
from fraudscope.operators.identifiers import IDENTIFIERS
from fraudscope.plans import file_scoring, scoring
from fraudscope.session import fresh_shared_path
from fraudscope.sources import feed, tables
from fraudscope.streaming import feed_jobs


def rows_of(df) -> list[str]:
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def arrive(rows, time, low, high, landing):
    rows.where(F.col(time).between(F.lit(low), F.lit(high))).coalesce(1).write.mode("append").parquet(landing)


def run_in_two_parts(spark, rows, time, source, job, new_stream=False):
    """Runs ``job`` on the earlier half of ``rows``, then again after the later half has arrived.

    With ``new_stream`` the second run has a checkpoint of its own and reads everything again.
    """
    times = sorted({r[0] for r in rows.select(time).collect()})
    landing, base = fresh_shared_path(spark, "test-landing"), fresh_shared_path(spark, "test-stream")
    middle = len(times) // 2
    for low, high in ((times[0], times[middle]), (times[middle + 1], times[-1])):
        arrive(rows, time, low, high, landing)
        result = job(source(spark, landing), f"{base}/out", f"{base}/checkpoint{low if new_stream else ''}".replace(":", ""))
    return result


def run_feed(spark, small_dir, job, new_stream=False):
    return run_in_two_parts(spark, tables.record_feed(spark, small_dir), "received_at", feed_jobs.feed_stream, job, new_stream)


@pytest.mark.parametrize("new_stream", [False, True])
def test_ingested_stream_equals_batch(spark, small_dir, new_stream):
    streamed = run_feed(spark, small_dir, feed_jobs.stream_ingest_feed, new_stream)
    assert rows_of(streamed) == rows_of(feed.ingest(tables.record_feed(spark, small_dir))[0])


def test_a_small_batch_is_kept_in_few_partitions(spark, small_dir):
    landing, base = fresh_shared_path(spark, "test-landing"), fresh_shared_path(spark, "test-stream")
    tables.record_feed(spark, small_dir).write.parquet(landing)
    partitions = []
    handle = feed_jobs._ingesting(lambda store, rows, classified: partitions.append(classified.rdd.getNumPartitions()))
    feed_jobs._run(feed_jobs.feed_stream(spark, landing), f"{base}/out", f"{base}/checkpoint", feed_jobs.ARRIVED, handle)
    assert partitions == [1]


@pytest.mark.parametrize("new_stream", [False, True])
def test_streamed_scores_equal_batch(spark, small_dir, new_stream):
    matrix = features.feature_matrix(tables.account_records(spark, small_dir)).where("fraudulent IS NOT NULL")
    path = forest.save(forest.fit(matrix, n_trees=5, max_depth=4), fresh_shared_path(spark, "test-model"))

    def job(stream, out, checkpoint):
        return feed_jobs.stream_score_feed(stream, path, out, checkpoint)

    whole = tables.record_feed(spark, small_dir)
    arrived = [r.line_id for r in feed.messages(whole).orderBy("first_received_at", "line_id").collect()]
    places = spark.createDataFrame(list(zip(arrived, range(len(arrived)))), "line_id long, account_id long")
    records = feed.ingest(whole)[0].join(places, "line_id").drop("line_id")
    expected = scoring.score_job(forest.load(path), records, fresh_shared_path(spark, "test-scores"))
    assert expected.select("verdict").distinct().count() == 2
    assert rows_of(run_feed(spark, small_dir, job, new_stream)) == rows_of(expected)


@pytest.mark.parametrize("new_stream", [False, True])
def test_streamed_features_equal_batch(spark, small_dir, new_stream):
    records = feed.ingest(tables.record_feed(spark, small_dir))[0].withColumnRenamed("line_id", "account_id")
    streamed = {r.customerEmail: r.asDict() for r in run_feed(spark, small_dir, feed_jobs.stream_email_features, new_stream).collect()}
    batch = {r.customerEmail: r.asDict() for r in features.email_features(records).collect()}
    assert streamed.keys() == batch.keys()
    assert all(streamed[email] == pytest.approx(batch[email]) for email in batch)


def test_hourly_counts_add_up(spark, small_dir):
    deliveries = tables.record_feed(spark, small_dir)
    counts = run_feed(spark, small_dir, feed_jobs.stream_feed_hourly_counts).collect()
    assert sum(r.n_rows for r in counts) == deliveries.count()
    assert sum(r.n_messages for r in counts) == deliveries.select("line_id").distinct().count()
    assert all(r.n_blank + r.n_invalid + r.n_records == r.n_messages for r in counts)


def test_alerts_name_the_first_two_holders(spark, small_dir):
    deliveries = tables.record_feed(spark, small_dir)
    arrival = {r.line_id: r.first_received_at for r in feed.messages(deliveries).collect()}
    holders = {}
    for r in sorted(feed.ingest(deliveries)[0].collect(), key=lambda r: (arrival[r.line_id], r.line_id)):
        for name, field in IDENTIFIERS.items():
            if r.customer[field] is not None:
                holders.setdefault((name, r.customer[field]), []).append(r.line_id)
    expected = {(*key, *ids[:2], arrival[ids[1]]) for key, ids in holders.items() if len(ids) > 1}
    found = [tuple(r) for r in run_feed(spark, small_dir, feed_jobs.stream_shared_identifier_alerts).collect()]
    assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("new_stream", [False, True])
def test_streamed_verdicts_equal_batch(spark, small_dir, new_stream):
    runs = tables.prior_verdicts(spark, small_dir)
    table = run_in_two_parts(spark, runs, "scored_at", feed_jobs.verdict_stream, feed_jobs.stream_verdict_upsert, new_stream)
    assert rows_of(table) == rows_of(verdicts.current_verdicts(runs))


def test_lines_keep_their_ids_however_files_are_split(spark):
    # Made-up lines for the test, in two files of very different length.
    folder = fresh_shared_path(spark, "test-lines")
    for name, n in (("a", 2000), ("b", 3)):
        spark.range(n).coalesce(1).select(F.concat(F.lit(f"{name} "), F.col("id"))).write.text(f"{folder}/source_file={name}")
    expected = {((name, i), f"{name} {i}") for name, n in (("a", 2000), ("b", 3)) for i in range(n)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "1000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert {(tuple(r.line_id), r.line) for r in feed.lines_from_files(spark, folder).collect()} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_to_verdicts(spark):
    # Made-up accounts for the test: every third one is fraudulent and has many orders; one line is cut off.
    def line(i):
        orders = [{"orderId": str(k), "orderAmount": 10.0, "orderState": "failed"} for k in range(9 if i % 3 == 0 else 1)]
        return json.dumps({"customer": {"customerEmail": f"m{i % 30}"}, "orders": orders, "fraudulent": i % 3 == 0})

    folder, out = fresh_shared_path(spark, "test-files"), fresh_shared_path(spark, "test-out")
    for name, ids in (("x.jsonl", range(45)), ("y.jsonl", range(45, 60))):
        lines = [line(i) for i in ids] + ['{"customer": {', ""]
        spark.createDataFrame([(text,) for text in lines], "value string").coalesce(1).write.text(f"{folder}/source_file={name}")
    for _ in range(2):
        result = file_scoring.train_and_score_files(spark, folder, f"{out}/model", out, n_trees=5, max_depth=3)
        found = {r.customerEmail: tuple(r)[1:] for r in result.collect()}
        assert found == {
            f"m{i}": (2, "y.jsonl" if i >= 15 else "x.jsonl", "Fraudulent" if i % 3 == 0 else "Not fraudulent") for i in range(30)
        }
    assert sorted(r.source_file for r in spark.read.json(f"{out}/malformed").collect()) == ["x.jsonl", "y.jsonl"]
