"""Hard negatives and approximate neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.llm import negatives, neighbours
from fraudscope.llm.negatives import hard_negatives, scaled_vectors
from fraudscope.llm.neighbours import embedding_nearest, nearest_vectors

EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def expected_negatives(vectors: np.ndarray, labels: np.ndarray, anchors: range) -> set[tuple]:
    scores, ids, rows = vectors @ vectors.T, np.arange(len(vectors)), set()
    for a in anchors:
        ranked = sorted((i for i in ids if i != a), key=lambda i: (-scores[a, i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            fits = [i for i in ranked if labels[i] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]]
            rows |= {(a, p, rank, n, scores[a, p], scores[a, n]) for rank, n in enumerate(fits[:5], 1)}
    return rows


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 100)
    rng = np.random.default_rng(6)
    centres = rng.integers(-40, 40, (6, 20))
    vectors = centres[rng.integers(0, 6, 500)] + rng.integers(-12, 12, (500, 20))
    vectors[100:160] = vectors[99]  # many ties
    vectors[200] = 0
    labels = rng.integers(0, 4, 500)
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [rows[0], (900, None, 1, "x"), (901, [], 1, "x"), (902, rows[5][1], None, "x"), (1000, [5, 5], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, values array<long>, label int, shard string")
    found = hard_negatives(table, table.where("vec_id % 10 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = [tuple(row) for row in found.collect()]
    assert len(result) == len(set(result)) and set(result) == expected_negatives(vectors, labels, range(0, 500, 10))
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0


def test_scaling_leaves_out_vectors_that_are_not_finite(spark):
    rows = [(1, [0.5, -0.3], 0), (2, [float("nan"), 1.0], 0), (3, None, 0), (4, [None, 1.0], 0), (5, [float("inf"), 1.0], 0)]
    assert [tuple(row) for row in scaled_vectors(spark.createDataFrame(rows, EMBEDDINGS)).collect()] == [(1, 0, [128, -77])]


@pytest.mark.parametrize("clustered", [False, True])
def test_nearest_vectors_are_mostly_the_true_ones(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(4000, 24)) * rng.uniform(0.2, 3, (4000, 1))
    if clustered:
        vectors = 8 * rng.normal(size=(30, 24))[rng.integers(0, 30, 4000)] + 0.1 * vectors
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], EMBEDDINGS)
    found = nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=10).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true = {(q, i) for q in range(0, 4000, 20) for i in np.argsort(-scores[q])[:10].tolist()}
    assert len(found) == len(true) and len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)
    assert all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9 for r in found)


def test_copies_of_a_vector_are_found_by_smallest_id(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([np.tile(rng.normal(size=8), (700, 1)), rng.normal(size=(300, 8)) / 100])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [rows[3], (2000, [0.0] * 8, 0), (2001, None, 0), (2002, [float("nan")] * 8, 0), (2003, [], 0), (2004, [1e300, 1.0], 0)]
    table = spark.createDataFrame(rows, EMBEDDINGS)
    found = nearest_vectors(table, table.where("vec_id in (3, 650, 2000, 2001, 2002, 2003, 2004)"), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [
        *((3, rank, i) for rank, i in enumerate([0, 1, 2, 4, 5], 1)),
        *((650, rank, i) for rank, i in enumerate([0, 1, 2, 3, 4], 1)),
    ]
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_few_vectors_are_all_found(spark, tmp_path):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=4).tolist(), 0) for i in range(12)]
    spark.createDataFrame(rows, EMBEDDINGS).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = embedding_nearest(spark, str(tmp_path))
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert sorted(r.vec_id for r in found.collect()) == list(range(1, 12))
