"""Ingestion, the verdict table, the exact split and the model jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fraudscope.functions.jsonlines import line_problem
from fraudscope.model import prepare
from fraudscope.operators import features, verdicts
from fraudscope.plans import catalog, ingest, scoring, training, verdict_store
from fraudscope.sources import feed, tables


def problems(spark, lines: list[str | None]) -> list[str | None]:
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, text string")
    return [r[0] for r in rows.orderBy("i").select(line_problem(F.col("text"))).collect()]


def test_line_rules(spark):
    # Made-up lines for the test: valid, NaN amounts, and several kinds of broken text.
    email = '{"customer": {"customerEmail": "a@x"}'
    expected = {
        email + ', "orders": [{"orderAmount": NaN}, null, {"orderAmount":NaN,"orderId":null}], "extra": {"a": [1]}}': None,
        email + ', "orders": null, "transactions": [], "fraudulent": true}': None,
        '{"customer": {"customerEmail": ": NaN, \\"x\\" ]}"}}': None,
        '{"customer": {"customerEmail": "a", "customerEmail": "b"}, "z": 1, "z": 2}': None,
        '{"orders": [{"orderAmount": 1e3}, {"orderAmount": -2.5}], "customer": {}}': None,
        email + "}}": "invalid JSON",
        email + "}]": "invalid JSON",
        email + "} {}": "invalid JSON",
        email + "}, {}": "invalid JSON",
        email + "}, 1": "invalid JSON",
        email + ', "orders": [{"orderId": "o"}': "invalid JSON",
        email + ', "orders": [{"orderAmount": Infinity}]}': "invalid JSON",
        email + ', "extra": -Infinity}': "invalid JSON",
        email + ', "extra": 01}': "invalid JSON",
        "{'customer': {}}": "invalid JSON",
        '{"customer": {"customerEmail": "a\tb"}}': "invalid JSON",
        "[" * 100_000: "invalid JSON",
        "x": "invalid JSON",
        '[{"customer": {}}]': "not a JSON object",
        '"{}"': "not a JSON object",
        '{"customer": null}': "no customer object",
        '{"customer": [{"customerEmail": "a"}]}': "no customer object",
        '{"orders": []}': "no customer object",
        '{"customer": {"customerEmail": 5}}': "wrong type: $.customer.customerEmail is not a string",
        '{"customer": {"customerEmail": NaN}}': "wrong type: $.customer.customerEmail is not a string",
        '{"customer": {"customerPhone": {"a": 1}}}': "wrong type: $.customer.customerPhone is not a string",
        email + ', "fraudulent": "true"}': "wrong type: $.fraudulent is not a boolean",
        email + ', "fraudulent": 1}': "wrong type: $.fraudulent is not a boolean",
        email + ', "orders": [{}, {"orderAmount": "5"}]}': "wrong type: $.orders.orderAmount is not a number",
        email + ', "orders": {}}': "wrong type: an object or array is expected",
        email + ', "orders": [5]}': "wrong type: an object or array is expected",
        email + ', "orders": [[{"orderId": "1"}]]}': "wrong type: an object or array is expected",
    }
    assert dict(zip(expected, problems(spark, list(expected)))) == expected
    assert problems(spark, [None]) == ["missing line"]


def test_lines_are_checked_without_python(spark, small_dir):
    plan = feed.classify(tables.record_feed(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_ingest_counts_each_message_once(spark):
    # Made-up deliveries: a redelivered message, a blank line and a broken line.
    good = '  {"customer": {"customerEmail": "a@x"}, "orders": [{"orderAmount": NaN}]}  '
    rows = [
        (1, "f1", good, "2026-01-01 00:00:00", "2026-01-01 00:01:00"),
        (1, "f1", good, "2026-01-01 00:00:00", "2026-01-03 00:00:00"),
        (2, "f1", "   ", "2026-01-01 00:00:00", "2026-01-01 00:01:00"),
        (3, "f2", '{"customer": {}', "2026-01-02 00:00:00", "2026-01-02 00:01:00"),
        (4, "f2", '{"customer": {"customerEmail": "b@x"}}', "2026-01-02 00:00:00", "2026-01-20 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string, sent_at string, received_at string")
    df = df.withColumns({"sent_at": F.to_timestamp("sent_at"), "received_at": F.to_timestamp("received_at")})
    records, quarantined = feed.ingest(df)
    got = {r["line_id"]: r for r in records.collect()}
    assert sorted(got) == [1, 4]
    assert got[1]["orders"][0]["orderAmount"] is None
    assert [r["line_id"] for r in quarantined.collect()] == [3]
    accepted, rejected = feed.strict_file_read(df)
    assert {r["source_file"] for r in accepted.collect()} == {"f1"}
    assert [r["line_id"] for r in rejected.collect()] == [3]
    out = tempfile.mkdtemp(dir=os.environ.get("TMPDIR"))
    first = ingest.ingest_incrementally(df, out, window_seconds=86_400, max_windows=1)
    assert [r["line_id"] for r in first.collect()] == [1]
    final = ingest.ingest_incrementally(df, out, window_seconds=86_400)
    assert sorted(r["line_id"] for r in final.collect()) == [1, 4]
    again = ingest.ingest_incrementally(df, out, window_seconds=86_400)
    assert again.count() == 2


def test_incremental_ingest_equals_one_run(spark, small_dir):
    whole = catalog.ingest_feed(spark, small_dir)
    incremental = catalog.ingest_feed_restart(spark, small_dir)
    key = sorted(map(repr, whole.collect()))
    assert sorted(map(repr, incremental.collect())) == key


def test_verdict_table_merge_is_idempotent(spark, small_dir):
    runs = tables.prior_verdicts(spark, small_dir)
    root = tempfile.mkdtemp(dir=os.environ.get("TMPDIR"))
    once = sorted(map(tuple, verdict_store.upsert_runs(runs, root).collect()))
    twice = sorted(map(tuple, verdict_store.upsert_runs(runs, root).collect()))
    assert once == twice
    early, late = runs.where("scored_at < '2026-04-01'"), runs.where("scored_at >= '2026-04-01'")
    root2 = tempfile.mkdtemp(dir=os.environ.get("TMPDIR"))
    verdict_store.merge_batch(late, root2)
    verdict_store.merge_batch(early, root2)
    assert sorted(map(tuple, verdict_store.read_current(spark, root2).collect())) == once


def test_split_is_exact_and_partition_free(spark, mid_dir):
    fm = features.feature_matrix(tables.account_records(spark, mid_dir))
    a = {r["account_id"]: r["subset"] for r in prepare.train_test_split(fm).collect()}
    b = {r["account_id"]: r["subset"] for r in prepare.train_test_split(fm.repartition(3).orderBy("fraudulent")).collect()}
    n = fm.where("fraudulent IS NOT NULL").count()
    assert a == b
    assert sum(v == "test" for v in a.values()) == -(-n // 5)


def test_train_save_load_and_score(spark, small_dir):
    metrics = catalog.train_job(spark, small_dir).first()
    assert metrics["n_train"] + metrics["n_test"] == tables.account_records(spark, small_dir).where(
        "customer.customerEmail IS NOT NULL AND fraudulent IS NOT NULL"
    ).count()
    assert 0 <= metrics["test_accuracy"] <= 1
    imp = catalog.feature_importances(spark, small_dir).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert [r["rank"] for r in imp] == list(range(1, 20))
    roundtrip = catalog.model_roundtrip(spark, small_dir)
    assert roundtrip.where("prediction_before <> prediction_after").count() == 0
    model = catalog.saved_model(spark, small_dir)
    batch = tables.scoring_records(spark, small_dir)
    plain = scoring.predict_accounts(model, batch).collect()
    labelled = scoring.predict_accounts(model, batch.withColumn("fraudulent", F.lit(True))).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, labelled))


def test_single_class_training_is_refused(spark, small_dir):
    records = tables.account_records(spark, small_dir).withColumn("fraudulent", F.lit(False))
    out = tempfile.mkdtemp(dir=os.environ.get("TMPDIR"))
    try:
        training.train_job(records, os.path.join(out, "model"), max_depth=5, n_trees=5)
    except ValueError as e:
        assert "one class" in str(e)
    else:
        raise AssertionError("a one-class training set was accepted")


def test_verdict_per_email_takes_largest_account(spark):
    rows = [(1, "a@x", 1, "Fraudulent"), (2, "a@x", 0, "Not fraudulent"), (3, "b@x", 1, "Fraudulent")]
    df = spark.createDataFrame(rows, "account_id long, customerEmail string, prediction int, verdict string")
    got = dict(map(tuple, scoring.verdict_per_email(df).collect()))
    assert got == {"a@x": "Not fraudulent", "b@x": "Fraudulent"}
    current = verdicts.current_verdicts(
        spark.createDataFrame(
            [("a", "Not fraudulent", "m1", "2026-01-01"), ("a", "Fraudulent", "m0", "2026-01-01")],
            "customerEmail string, verdict string, model_name string, scored_at string",
        )
    ).first()
    assert current["verdict"] == "Fraudulent"
