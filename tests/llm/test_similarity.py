"""Near-duplicate groups, vector links and top-k lists against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.llm import vectors as vector_search
from fraudscope.llm.simhash import BKTree, bits_apart, fingerprint, near_duplicate_groups, without_near_duplicates
from fraudscope.llm.topk import ImpactIndex, top_inner_products
from fraudscope.llm.vectors import near_duplicate_vectors


def groups_by_brute_force(keys: list, linked) -> dict:
    """Smallest key that links lead to, for each key."""
    smallest = {key: key for key in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if smallest[a] > smallest[b] and linked(a, b):
                    smallest[a], changed = smallest[b], True
    return smallest


def test_tree_finds_all_values_within_the_radius():
    rng = np.random.default_rng(0)
    base = rng.integers(-(2**63), 2**63, 5)
    values = {int(b ^ (1 << int(i)) ^ (1 << int(j))) for b in base for i, j in rng.integers(0, 63, (40, 2))}
    tree = BKTree()
    for value in values:
        tree.add(value)
    for value in base.tolist():
        assert set(tree.within(value, 2)) == {v for v in values if bits_apart(v, value) <= 2}


def test_fingerprint_ignores_case_and_white_space():
    assert fingerprint(b"One  two\nTHREE four") == fingerprint(b"one two three four")
    assert fingerprint(b" \t") == bytes(8) == fingerprint(b"")
    assert fingerprint(b"one two") != fingerprint(b"two one")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(500)]
    long = [" ".join(rng.choice(words, 400)) for _ in range(6)]
    copies = [text + f" {i}" for text in long for i in range(5)]
    return [(i + 1, text) for i, text in enumerate([*long, *copies, long[0], None, "", "  ", "short"])]


def test_groups_equal_brute_force(spark, texts):
    prints = {i: int.from_bytes(fingerprint((text or "").encode())) for i, text in texts}
    expected = groups_by_brute_force(list(prints), lambda a, b: bits_apart(prints[a], prints[b]) <= 2)
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(rows).collect()} == expected
    kept = without_near_duplicates(rows.unionByName(rows.limit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_documents_without_id_stay(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (5, "a b c d")], "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in without_near_duplicates(rows).collect()))) == ["3", "None", "None"]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base + 0.02 * rng.normal(size=base.shape), base[:5], base[:3] * 2]).astype(np.float32)
    rows = [(i, vector.tolist(), i % 2 if i % 30 > 20 else 0) for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(100 + i, vector, 0) for i, vector in enumerate(odd)] + [(200, rows[0][1], None)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = lambda a, b: a != b and rows[a][2] == rows[b][2] and units[a] @ units[b] >= 0.93
    ids = range(len(vectors))
    expected = groups_by_brute_force(list(ids), linked)
    for i in ids:
        assert (found[i].n_links, found[i].component_id) == (sum(linked(i, j) for j in ids), expected[i])
    for i in [*range(100, 105), 200]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_links_across_lists_and_split_groups_equal_brute_force(spark, monkeypatch):
    for name, value in {"LIST_SIZE": 60, "BLOCK_ROWS": 16, "VISITOR_ROWS": 16, "REACH": 1}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 6))
    vectors = (centres[rng.integers(0, 12, 500)] + 0.3 * rng.normal(size=(500, 6))).astype(np.float32)
    vectors[400:420] = vectors[0]
    vectors[420], vectors[421] = [0, 1, 2, 3, 4, 5], [-0.0, 1, 2, 3, 4, 5]
    rows = [(i, v.tolist(), "ab"[i % 5 == 0]) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    expected = groups_by_brute_force(list(range(500)), lambda a, b: linked[a, b])
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (linked[i].sum(), expected[i]) for i in range(500)}


def test_top_lists_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-30, 30, (400, 12))
    vectors[50:90] = vectors[49]  # many ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, values array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(rows, rows.where("vec_id % 7 = 0"), k=9).collect()}
    for query in range(0, 400, 7):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-scores[i], i))[:9]
        assert [found[query, rank + 1] for rank in range(9)] == [(i, scores[i]) for i in best]
    few = rows.where("vec_id < 3")
    assert top_inner_products(few, few, k=9).count() == 6
    assert top_inner_products(rows.limit(0), rows, k=9).count() == 0


def test_index_stops_before_the_lowest_impacts_and_stays_exact():
    rng = np.random.default_rng(5)
    vectors = np.where(rng.random((3000, 40)) < 0.1, rng.integers(20, 60, (3000, 40)), 1)
    queries = vectors[:4]
    for q, ids, scores in ImpactIndex(np.arange(3000), vectors).search(queries, np.arange(4), 5):
        exact = vectors @ queries[q]
        exact[q] = -1
        best = np.lexsort((np.arange(3000), -exact))[:5]
        assert ids.tolist() == best.tolist() and scores.tolist() == exact[best].tolist()
