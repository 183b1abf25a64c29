"""Statistics on small hand-worked tables, and the jobs that choose, save and apply models."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.model import forest, growth, prepare
from fraudscope.operators import features, profile
from fraudscope.plans import catalog, scoring, training, verdict_store
from fraudscope.schema import FEATURES
from fraudscope.session import fresh_shared_path
from fraudscope.sources import storage, tables


@pytest.fixture
def few_trees(monkeypatch):
    """Small forests, so that jobs which fit many finish soon."""
    full = forest.classifier
    monkeypatch.setattr(forest, "classifier", lambda *_, **args: full(n_trees=5, max_depth=args.get("max_depth", 4)))


def long_table(spark, values, group="a"):
    return spark.createDataFrame([(group, v) for v in values], "column_name string, value double")


def test_quartiles_interpolate_between_repeated_values(spark):
    long = long_table(spark, [1.0, 2.0, 2.0, 2.0, 10.0, None]).unionByName(long_table(spark, [7.0], "b"))
    ranked = profile.ranked_values(long, ["column_name"])
    found = {r[0]: tuple(r)[1:] for r in profile.exact_statistics(ranked, ["column_name"], {"q": 0.25, "r": 0.9}).collect()}
    assert found["a"] == pytest.approx((5, 3.4, 13.8**0.5, 1.0, 10.0, 2.0, 2.0 + 0.6 * 8))
    assert found["b"] == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0)


def test_common_values_stay_one_row_each(spark):
    ranked = profile.ranked_values(long_table(spark, [0.0] * 500 + [1.0, 3.0]), ["column_name"])
    assert sorted((r.value, r.n, r._rank) for r in ranked.collect()) == [(0.0, 500, 0), (1.0, 1, 500), (3.0, 1, 501)]


def test_sketch_and_exact_boxes_agree_on_few_values(spark):
    rows = [(i, i % 2, *[float(i % 7) if i else 100.0] * len(profile.BOX_FEATURES)) for i in range(70)]
    matrix = spark.createDataFrame(rows, "account_id long, fraudulent int, " + ", ".join(f"{c} double" for c in profile.BOX_FEATURES))
    exact = {(r.fraudulent, r.feature): r for r in profile.class_box_stats(matrix).collect()}
    sketch = {(r.fraudulent, r.feature): r for r in profile.approx_class_box_stats(matrix).collect()}
    assert exact.keys() == sketch.keys() and len(exact) == 16
    for key, box in exact.items():
        assert (box.lower_whisker, box.upper_whisker, box.n_outliers) == (0.0, 6.0, 0 if key[0] else 1)
        assert tuple(sketch[key])[5:] == tuple(box)[5:]


def test_statistics_of_an_empty_table(spark, small_dir):
    empty = tables.account_records(spark, small_dir).limit(0)
    assert profile.describe_features(features.feature_matrix(empty)).count() == 0
    assert profile.class_box_stats(features.feature_matrix(empty)).count() == 0
    assert prepare.train_test_split(features.feature_matrix(empty)).count() == 0


def test_standardised_features_have_mean_0_and_deviation_1(spark):
    rows = spark.createDataFrame([(1, 1, 2.0, 5.0), (2, 0, 4.0, 5.0), (3, None, 6.0, 5.0)], "account_id long, fraudulent int, a double, b double")
    found = {r.account_id: (r.fraudulent, r.a, r.b) for r in prepare.standardize(rows, ["a", "b"]).collect()}
    assert found == {1: (1, pytest.approx(-(1.5**0.5)), 0.0), 2: (0, 0.0, 0.0), 3: (None, pytest.approx(1.5**0.5), 0.0)}
    assert {tuple(r.features) for r in prepare.separate_xy(rows, ["a", "b"]).collect()} == {(2.0, 5.0), (4.0, 5.0)}


def test_retraining_keeps_the_old_model_until_the_new_one_is_whole(spark, small_dir, monkeypatch):
    root = fresh_shared_path(spark, "test-models")
    records = tables.account_records(spark, small_dir)
    first = training.train_job(records, root, n_trees=3, max_depth=3).first()["model_path"]

    def crash(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "touch", crash)
        training.train_job(records, root, n_trees=3, max_depth=3)
    assert forest.saved_path(spark, root) == first
    second = training.train_job(records, root, n_trees=3, max_depth=3).first()["model_path"]
    assert forest.saved_path(spark, root) == second != first


def test_a_changed_table_never_meets_an_old_model(spark, small_dir):
    folder = fresh_shared_path(spark, "test-data")
    records = tables.account_records(spark, small_dir)
    records.write.parquet(tables.table_path(folder, "account_records"))
    before = catalog.model_root(spark, folder)
    assert catalog.model_root(spark, folder) == before
    records.limit(10).write.mode("overwrite").parquet(tables.table_path(folder, "account_records"))
    assert catalog.model_root(spark, folder) != before


def test_model_choice_and_thresholds(spark, small_dir, few_trees):
    chosen = catalog.select_model(spark, small_dir).collect()
    assert sum(r.chosen for r in chosen) == 1
    assert max(chosen, key=lambda r: r.mean_accuracy).mean_accuracy == next(r.mean_accuracy for r in chosen if r.chosen)
    assert all(0 <= r.mean_accuracy <= 1 and 0 <= r.mean_recall <= 1 for r in chosen)
    assert forest.saved_path(spark, catalog.model_root(spark, small_dir, "selected-models"))
    report = sorted(catalog.fraud_threshold_report(spark, small_dir).collect())
    n_train = catalog.train_test_split(spark, small_dir).where("subset = 'train'").count()
    assert [r.threshold_percent for r in report] == list(range(5, 100, 5))
    assert {r.tp + r.fn + r.fp + r.tn for r in report} == {n_train}
    assert len({r.tp + r.fn for r in report}) == 1
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(report, report[1:]))


def test_candidates_share_the_features_and_the_scaling_of_a_fold(spark, small_dir, monkeypatch):
    done = []

    def watch(module, name):
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args: done.append(name) or real(*args))

    watch(forest, "scaling_stats")
    watch(features, "feature_matrix")
    some = {c: model for c, model in training.candidates().items() if c[0] == "logistic_regression"}
    monkeypatch.setattr(training, "candidates", lambda: some)
    chosen = training.select_model(tables.account_records(spark, small_dir), fresh_shared_path(spark, "test-models")).collect()
    assert len(chosen) == 2 and sum(r.chosen for r in chosen) == 1
    # Once for each of three folds and once for the model that is saved.
    assert (done.count("scaling_stats"), done.count("feature_matrix")) == (4, 1)


def test_learning_curve_sizes(spark, small_dir, few_trees):
    curve = sorted(catalog.learning_curve(spark, small_dir).collect())
    assert len(curve) == 5 and [r.train_size for r in curve] == sorted(r.train_size for r in curve)
    assert all(0 <= r.mean_validation_accuracy <= 1 for r in curve)


def test_partitions_of_a_fit_grow_slower_than_its_rows():
    assert forest.partitions_for(10) == forest.partitions_for(160_000) == 8
    assert forest.partitions_for(16_000_000) == 80


def test_forests_remember_the_nodes_that_rows_have_reached(spark):
    assert forest.classifier().getCacheNodeIds()


def test_learning_curve_fits_on_several_partitions(spark, small_dir, few_trees, monkeypatch):
    partitions, plain = [], training._plain_forest

    class Watched:
        def __init__(self, *settings):
            self.pipeline = plain(*settings)

        def fit(self, rows):
            partitions.append(rows.rdd.getNumPartitions())
            return self.pipeline.fit(rows)

    monkeypatch.setattr(training, "_plain_forest", Watched)
    training.learning_curve(tables.account_records(spark, small_dir), fractions=[1.0])
    assert partitions == [8, 8, 8]


def test_scoring_run_shows_every_email_before_and_after(spark, small_dir):
    records = tables.account_records(spark, small_dir)
    root, out = fresh_shared_path(spark, "test-run"), fresh_shared_path(spark, "test-scores")
    model = forest.load(training.train_job(records, fresh_shared_path(spark, "test-models"), n_trees=3, max_depth=3).first()["model_path"])
    batch = tables.scoring_records(spark, small_dir)
    prior = tables.prior_verdicts(spark, small_dir)
    verdict_store.merge_batch(prior, root)
    found = {r.customerEmail: r for r in scoring.scoring_run(model, batch, root, out, "m").collect()}
    scored = {r.customerEmail: r.verdict for r in spark.read.json(out).collect()}
    assert found.keys() == scored.keys() | {r[0] for r in prior.select("customerEmail").collect()}
    for email, row in found.items():
        assert row.in_batch == (email in scored)
        assert row.verdict == scored.get(email, row.previous_verdict)
    # Merging the stored run once more changes nothing.
    current = sorted(verdict_store.read_current(spark, root).collect())
    verdict_store.merge_batch(verdict_store.read_current(spark, root).where(F.col("model_name") == "m"), root)
    assert sorted(verdict_store.read_current(spark, root).collect()) == current
    # A written result replaces the one before it.
    scoring.write_predictions(spark.createDataFrame([("a", "Fraudulent")], "customerEmail string, verdict string"), out)
    assert [tuple(r) for r in scoring.write_predictions(spark.createDataFrame([("b", "Fraudulent")], "customerEmail string, verdict string"), out).collect()] == [("b", "Fraudulent")]


def test_importances_name_every_feature(spark, small_dir):
    assert {r.feature for r in catalog.feature_importances(spark, small_dir).collect()} == set(FEATURES)


def test_key_at_a_rank_is_the_sorted_one(spark, monkeypatch):
    monkeypatch.setattr(prepare, "FEW_KEYS", 3)
    keys = [hashlib.md5(str(i % 300).encode()).hexdigest() for i in range(400)] + [hashlib.md5(b"often").hexdigest()] * 20
    rows = spark.createDataFrame([(key,) for key in keys], "_key string")
    often = sorted(keys).index(keys[-1])
    for rank in (0, 83, often, often + 19, len(keys) - 1):
        assert prepare.key_at(rows, rank) == sorted(keys)[rank]


def grown_on(spark, rows, **settings):
    columns = "account_id long, fraudulent int, a double, b double"
    return forest.fit(spark.createDataFrame(rows, columns), forest.classifier(**settings).setFeatureSubsetStrategy("2"), ["a", "b"])


def test_a_forest_finds_a_rule_of_two_features(spark):
    rows = [(i, int(i % 10 > 4 and i % 7 > 2), float(i % 10), float(i % 7)) for i in range(700)]
    model = grown_on(spark, rows, n_trees=7, max_depth=3)
    frame = spark.createDataFrame(rows, "account_id long, fraudulent int, a double, b double")
    assert {(r.prediction, r.probability) for r in forest.predict(model, frame.where("fraudulent = 1")).collect()} == {(1, 1.0)}
    assert {(r.prediction, r.probability) for r in forest.predict(model, frame.where("fraudulent = 0")).collect()} == {(0, 0.0)}
    assert forest.forest_of(model).getNumTrees == 7 and forest.forest_of(model).featureImportances.toArray().min() > 0
    assert forest.forest_of(grown_on(spark, rows, n_trees=7, max_depth=3)).toDebugString.split("\n")[1:] == forest.forest_of(model).toDebugString.split("\n")[1:]


def test_counts_give_the_split_with_the_purest_children():
    # One node, two candidate features of three bins; the second feature parts the labels.
    counts = np.array([[[[2, 2], [1, 1], [1, 1]], [[4, 0], [0, 3], [0, 1]]]])
    (split,) = growth.best_splits(counts, np.array([[5, 8]]))
    assert (split["feature"], split["cut"], *split["labels"], *split["left"]) == (8, 0, 4, 4, 4, 0)
    assert split["gain"] == pytest.approx(0.5)


def test_frequent_values_leave_bins_to_the_others():
    cuts = growth.cuts_between(np.array([0.0] * 900 + [float(i) for i in range(1, 101)]), 11)
    assert list(cuts) == [0.5 + 10 * i for i in range(10)]
