"""Folds of linked accounts, validation by them, and the reports on a model and its data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudscope.model import forest, prepare
from fraudscope.operators import features
from fraudscope.operators.identifiers import IDENTIFIERS
from fraudscope.plans import catalog, exploration, training
from fraudscope.schema import FEATURES
from fraudscope.session import fresh_shared_path
from fraudscope.sources import feed, tables


@pytest.fixture(scope="module")
def model(spark, small_dir):
    split = training.split_matrix(tables.account_records(spark, small_dir))
    return forest.fit(split.where("subset = 'train'"), n_trees=5, max_depth=4)


def test_linked_accounts_share_a_fold(spark, mid_dir):
    records = tables.account_records(spark, mid_dir)
    found = {r.account_id: r for r in catalog.linked_account_folds(spark, mid_dir).collect()}
    usable = {r.account_id: r.customer for r in records.where("customer.customerEmail IS NOT NULL AND fraudulent IS NOT NULL").collect()}
    assert found.keys() == usable.keys()
    for field in IDENTIFIERS.values():
        folds = {}
        for account, customer in usable.items():
            if customer[field] is not None:
                folds.setdefault(customer[field], set()).add(found[account].fold)
        assert all(len(own) == 1 for own in folds.values())
    sizes = {fold: sum(r.fold == fold for r in found.values()) for fold in range(3)}
    clusters = {}
    for r in found.values():
        clusters[r.component_id] = clusters.get(r.component_id, 0) + 1
    assert max(sizes.values()) - min(sizes.values()) <= max(clusters.values())
    shuffled = training.linked_account_folds(records.repartition(5).orderBy(F.rand(1))).collect()
    assert {r.account_id: r for r in shuffled} == found


def test_clusters_are_dealt_evenly(spark):
    sizes = [9, 7, 7, 4, 3, 3, 1, 1, 1, 1]
    rows = [(100 * c + i, c) for c, size in enumerate(sizes) for i in range(size)]
    folds = prepare.linked_folds(spark.createDataFrame(rows, "account_id long, component_id long"))
    counts = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert sum(counts) == sum(sizes) and max(counts) - min(counts) <= 9


def test_linked_and_random_validation_cover_all_accounts(spark, small_dir):
    found = training.linked_account_validation(tables.account_records(spark, small_dir), n_trees=3, max_depth=3).collect()
    total = catalog.linked_account_folds(spark, small_dir).count()
    assert [(r.split, r.fold) for r in found] == [(split, fold) for split in ("linked", "random") for fold in range(3)]
    assert all(r.n_train + r.tp + r.fn + r.fp + r.tn == total for r in found)
    assert all(r.accuracy == pytest.approx((r.tp + r.tn) / (total - r.n_train)) for r in found)
    fraud = [sum(r.tp + r.fn for r in found if r.split == split) for split in ("linked", "random")]
    assert fraud[0] == fraud[1]
    sizes = [total - r.n_train for r in found if r.split == "random"]
    assert max(sizes) - min(sizes) <= 1


def test_report_holds_every_section(spark, small_dir, model):
    records = tables.account_records(spark, small_dir)
    found = {(r.section, r.item, r.metric): r for r in exploration.report(records, model, fresh_shared_path(spark, "test-report")).collect()}
    assert found["schema_report", "Orders.orderAmount", "missing"].text == "double"
    assert found["column_summary", "FailureRatio", "missing"].value == 0
    assert found["table_shapes", "Customers", "n_rows"].value == records.count()
    assert sum(section == "correlations" for section, *_ in found) == (len(FEATURES) + 1) ** 2
    assert sum(section == "feature_importances" for section, *_ in found) == 2 * len(FEATURES)
    expected = {r.metric: r.value for r in training.holdout_evaluation(records, model).collect()}
    assert {metric: r.value for (section, _, metric), r in found.items() if section == "holdout_evaluation"} == expected


def test_schema_report_counts_missing_values(spark, small_dir):
    records = tables.account_records(spark, small_dir)
    found = {(r.table_name, r.column_name): r for r in catalog.schema_report(spark, small_dir).collect()}
    customers, orders = records.select("customer.*").toPandas(), records.select(F.inline("orders")).toPandas()
    for table, rows in (("Customers", customers), ("Orders", orders)):
        for column in rows.columns:
            assert found[table, column].missing == rows[column].isna().sum(), column
    assert {r.data_type for r in found.values()} <= {"bigint", "string", "double", "boolean"}


def test_holdout_and_training_scores_agree_with_predictions(spark, small_dir, model):
    records = tables.account_records(spark, small_dir)
    split = {r.account_id: r for r in training.split_matrix(records).collect()}
    predicted = {r.account_id: r.prediction for r in forest.predict(model, features.feature_matrix(records)).collect()}
    right = lambda subset: [predicted[a] == r.fraudulent for a, r in split.items() if r.subset == subset]
    metrics = {r.metric: r.value for r in training.holdout_evaluation(records, model).collect()}
    assert metrics["accuracy"] == pytest.approx(sum(right("test")) / len(right("test")))
    summary = training.forest_summary(records, model).first()
    assert (summary.n_trees, summary.n_features, summary.n_train) == (5, len(FEATURES), len(right("train")))
    assert summary.training_accuracy == pytest.approx(sum(right("train")) / len(right("train")))


def test_every_message_is_a_record_blank_or_quarantined(spark, mid_dir):
    deliveries = tables.record_feed(spark, mid_dir)
    quarantined = {r.line_id: r for r in catalog.quarantined_lines(spark, mid_dir).collect()}
    ingested = {r.line_id for r in feed.ingest(deliveries)[0].collect()}
    messages = {r.line_id: r.line.strip() for r in deliveries.collect()}
    assert quarantined and not quarantined.keys() & ingested
    assert quarantined.keys() | ingested == {line_id for line_id, text in messages.items() if text}
    assert all(r.reason and r.line == messages[line_id] for line_id, r in quarantined.items())
