"""Tables that grow batch by batch: what a merge touches, failures, splitting and clean-up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fraudscope.session import fresh_shared_path
from fraudscope.sources import keyed_store
from fraudscope.sources.keyed_store import KeyedStore, StoredTable

COUNTS = StoredTable("counts", "key string, n long", ("key",), lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))
NOTES = StoredTable("notes", "text string")


def counts(spark, keys):
    return spark.createDataFrame([(key, 1) for key in keys], "key string, n long")


def content(store):
    return {row.key: row.n for row in store.read(COUNTS).collect()}


def data_files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_small_batch_leaves_other_buckets_alone(spark):
    root = fresh_shared_path(spark, "test-store")
    store = KeyedStore(spark, root)
    store.merge(COUNTS, counts(spark, map(str, range(200))))
    store.commit()
    before = data_files(root)
    store.merge(COUNTS, counts(spark, ["7"]))
    store.commit()
    assert before <= data_files(root) and len(data_files(root) - before) == 1
    assert content(store) == {str(i): 2 if i == 7 else 1 for i in range(200)}
    near = store.read(COUNTS, near=counts(spark, ["7"]))
    assert len(near.inputFiles()) == 1 and near.where("key = '7'").count() == 1


def test_changes_count_only_once_committed(spark):
    root = fresh_shared_path(spark, "test-store")
    for attempt in range(2):
        store = KeyedStore(spark, root)
        assert store.begin("a", 0)
        store.append(NOTES, spark.createDataFrame([(f"attempt {attempt}",)], "text string"))
        store.merge(COUNTS, counts(spark, "xy"))
        assert content(KeyedStore(spark, root)) == {} and KeyedStore(spark, root).read(NOTES).count() == 0
    store.commit("a", 0)
    assert content(KeyedStore(spark, root)) == {"x": 1, "y": 1}
    assert [row.text for row in KeyedStore(spark, root).read(NOTES).collect()] == ["attempt 1"]
    assert not store.begin("a", 0) and store.begin("a", 1) and store.begin("another stream", 0)


def test_a_second_writer_is_refused(spark):
    root = fresh_shared_path(spark, "test-store")
    first, second = KeyedStore(spark, root), KeyedStore(spark, root)
    for store in (first, second):
        store.merge(COUNTS, counts(spark, "x"))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(keyed_store, "BUCKET_BYTES", 1)
    store = KeyedStore(spark, fresh_shared_path(spark, "test-store"))
    for _ in range(2):
        store.merge(COUNTS, counts(spark, map(str, range(100))))
        store.commit()
    assert store.state["tables"]["counts"]["buckets"] == 4 * keyed_store.FIRST_BUCKETS
    assert content(store) == {str(i): 2 for i in range(100)}


def test_replaced_files_go_after_one_more_commit(spark):
    root = fresh_shared_path(spark, "test-store")
    store = KeyedStore(spark, root)
    sizes = []
    for _ in range(5):
        earlier = store.read(COUNTS)
        store.merge(COUNTS, counts(spark, "x"))
        store.commit()
        earlier.count()  # still there
        sizes.append(len(data_files(root)))
    assert sizes == [1, 2, 2, 2, 2]
    # Another object leaves files alone that it has not made.
    other = KeyedStore(spark, root)
    other.merge(COUNTS, counts(spark, "x"))
    other.commit()
    assert len(data_files(root)) == 3 and content(other) == {"x": 6}
