"""Incremental ingestion over a growing feed, strict files, links to known fraud, constant columns."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from fraudscope.operators import identifiers, profile
from fraudscope.plans import catalog, ingest
from fraudscope.session import fresh_shared_path
from fraudscope.sources import feed, tables

DAY = 86_400


@pytest.mark.parametrize("seconds", [None, 0, 3600])
def test_a_feed_that_grows_equals_one_run(spark, small_dir, seconds):
    """The feed is cut inside a window, or between deliveries of the same moment."""
    whole = tables.record_feed(spark, small_dir)
    times = sorted(r[0] for r in whole.select("received_at").collect())
    half = F.lit(times[len(times) // 2])
    if seconds is None:
        # Every second delivery of the moment at the cut comes later; there are two copies of each.
        whole = whole.unionByName(whole.where(F.col("received_at") == half).withColumn("line_id", F.col("line_id") + 10**9))
        early = whole.where((F.col("received_at") < half) | ((F.col("received_at") == half) & (F.col("line_id") < 10**9)))
    else:
        early = whole.where(F.col("received_at") <= half + F.make_dt_interval(secs=F.lit(seconds)))
    out = fresh_shared_path(spark, "test-growing")
    ingest.ingest_incrementally(early, out, window_seconds=60 * DAY)
    records = ingest.ingest_incrementally(whole, out, window_seconds=60 * DAY)
    expected, quarantined = feed.ingest(whole)
    assert sorted(map(repr, records.collect())) == sorted(map(repr, expected.collect()))
    assert sorted(map(repr, ingest.committed_table(whole, out, "quarantine").collect())) == sorted(map(repr, quarantined.collect()))


def test_a_batch_written_but_not_committed_is_done_again(spark, small_dir, monkeypatch):
    whole = tables.record_feed(spark, small_dir)
    out = fresh_shared_path(spark, "test-crash")
    ingest.ingest_incrementally(whole, out, window_seconds=60 * DAY, max_windows=1)

    def crash(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest.storage, "touch", crash)
        ingest.ingest_incrementally(whole, out, window_seconds=60 * DAY)
    records = ingest.ingest_incrementally(whole, out, window_seconds=60 * DAY)
    assert sorted(map(repr, records.collect())) == sorted(map(repr, feed.ingest(whole)[0].collect()))


def test_file_report_agrees_with_strict_reading(spark, small_dir):
    report = catalog.file_acceptance_report(spark, small_dir).collect()
    assert all(r.n_blank + r.n_malformed + r.n_records == r.n_messages for r in report)
    assert sum(r.n_records for r in report if r.accepted) == catalog.read_profiles(spark, small_dir).count()


def test_links_and_emails_equal_reference_sql(spark, small_dir):
    assert_same_rows(catalog.known_fraud_links(spark, small_dir), identifiers.KNOWN_FRAUD_LINKS_SQL, small_dir)
    assert_same_rows(catalog.email_normalisation_audit(spark, small_dir), identifiers.EMAIL_NORMALISATION_AUDIT_SQL, small_dir)


def test_clusters_are_ranked_by_fraud_rate(spark):
    # Accounts 1-2, 3-4, 5-6 and 7-8 share an email; account 9 stands alone.
    labels = [True, True, True, None, False, True, None, None, True]
    rows = [(i + 1, (f"m{i // 2}", None, None, None, None), label) for i, label in enumerate(labels)]
    kind = "struct<" + ",".join(f"{field}:string" for field in identifiers.IDENTIFIERS.values()) + ">"
    records = spark.createDataFrame(rows, f"account_id long, customer {kind}, fraudulent boolean")
    found = {r.component_id: tuple(r)[1:] for r in identifiers.account_cluster_fraud_rates(records).collect()}
    assert found == {1: (2, 2, 2, 1.0, 1), 3: (2, 1, 1, 1.0, 2), 5: (2, 2, 1, 0.5, 3), 7: (2, 0, 0, None, None)}


def test_constant_column_has_no_correlation(spark):
    rows = spark.createDataFrame([(0, 1.0, 5.0), (1, 2.0, 5.0), (1, 4.0, 5.0)], "fraudulent int, a double, b double")
    found = {(r.x, r.y): r.r for r in profile.correlation_matrix(rows, ["a", "b"]).collect()}
    assert found[("a", "a")] == 1 and found[("b", "b")] is None and found[("a", "b")] is None
