"""Approximate nearest neighbours by inner product, from small-world graphs.

Each shard of the vectors gets a graph of layers.  The lowest holds all of them, and each
layer above a fraction of the one below.  A search walks through the sparse layers towards
its query and then keeps the best vectors it meets in the lowest.  Searches of a batch walk
in step, so that every step is a few array operations.  The shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.shards import answer_by_shard
from fraudscope.llm.vectors import finite

TOP = 20
SHARD_ROWS = 16_384
#: Links that a new vector makes, and most that one keeps.
NEW_LINKS, MOST_LINKS = 16, 32
#: Nearest vectors among which a new one chooses its links, and those that a search keeps at a time.
CANDIDATES, BEAM = 64, 64
#: Each layer has this share of the one below; the top one has no more vectors than ``TOP_LAYER``.
SHRINKAGE = 16
TOP_LAYER = 64
#: Vectors that are inserted or looked for together.
AT_ONCE = 512


class LayeredGraph:
    """Navigable small-world graph over points of length 1.

    Layer l holds the first ``len(links[l])`` points.  ``links[l]`` is a flat array with a
    row of neighbours for each, filled up with -1.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        sizes = [len(points)]
        while sizes[-1] > TOP_LAYER:
            sizes.append(-(-sizes[-1] // SHRINKAGE))
        self.links: list[np.ndarray] = [np.empty((0, MOST_LINKS), np.int32)] * len(sizes)
        for layer in reversed(range(len(sizes))):
            self.links[layer] = np.full((sizes[layer], MOST_LINKS), -1, np.int32)
            for start in range(0, sizes[layer], AT_ONCE):
                self._insert(layer, np.arange(start, min(start + AT_ONCE, sizes[layer])))

    def _insert(self, layer: int, new: np.ndarray) -> None:
        """Links points with near ones of those before them.

        As a shard is bounded, matrix products find the nearest ones sooner than walks would.
        """
        earlier = np.arange(new[-1] + 1)
        nearness = np.where(earlier < new[:, None], self.points[new] @ self.points[earlier].T, -np.inf)
        places = np.argpartition(-nearness, min(CANDIDATES, len(earlier) - 1), axis=1)[:, :CANDIDATES]
        places, nearness = _nearest(places, np.take_along_axis(nearness, places, 1), CANDIDATES)
        chosen = self._spread(places, nearness, NEW_LINKS)
        self.links[layer][new, : chosen.shape[1]] = chosen
        # The points found link back.
        row, column = np.nonzero(chosen >= 0)
        target, source = chosen[row, column], new[row]
        near = np.einsum("ij,ij->i", self.points[target], self.points[source])
        order = np.lexsort((-near, target))
        target, source = target[order], source[order]
        met, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        added = np.full((len(met), MOST_LINKS), -1, np.int32)
        few = rank < MOST_LINKS
        added[np.repeat(np.arange(len(met)), count)[few], rank[few]] = source[few]
        places = np.hstack([self.links[layer][met], added])
        full = (places >= 0).sum(axis=1) > MOST_LINKS
        self.links[layer][met[~full]] = np.take_along_axis(places[~full], np.argsort(places[~full] < 0, axis=1, kind="stable"), 1)[:, :MOST_LINKS]
        for part in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // AT_ONCE) or 1):
            nearness = np.where(places[part] >= 0, np.einsum("ijk,ik->ij", self.points[places[part]], self.points[met[part]]), -np.inf)
            self.links[layer][met[part]] = self._spread(*_nearest(places[part], nearness, places.shape[1]), MOST_LINKS)

    def _spread(self, places: np.ndarray, nearness: np.ndarray, count: int) -> np.ndarray:
        """Chooses neighbours that lie in different directions, then the nearest of the others."""
        points = self.points[places]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(places.shape, bool)
        for i in range(places.shape[1]):
            hidden = (chosen & (between[:, i] > nearness[:, i, None])).any(axis=1)
            chosen[:, i] = ~hidden & (nearness[:, i] > -np.inf)
        order = np.argsort(np.where(chosen, 0, 1) + 2 * (nearness == -np.inf), axis=1, kind="stable")[:, :count]
        return np.where(np.take_along_axis(nearness, order, 1) > -np.inf, np.take_along_axis(places, order, 1), -1)

    def _entry(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Where to enter a layer: the nearest point found in those above it."""
        entry = np.zeros(len(queries), int)
        for above in reversed(range(layer + 1, len(self.links))):
            entry = self._walk(above, queries, entry, 4)[0][:, 0]
        return entry

    def _walk(self, layer: int, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points that each query meets, nearest first, and how near they are."""
        links, every = self.links[layer], np.arange(len(queries))
        places = np.full((len(queries), beam), -1)
        nearness = np.full((len(queries), beam), -np.inf, np.float32)
        waiting = np.zeros((len(queries), beam), bool)
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True  # where a missing link leads
        places[:, 0], waiting[:, 0], seen[every, entry] = entry, True, True
        nearness[:, 0] = np.einsum("ij,ij->i", self.points[entry], queries)
        going = every
        while len(going):
            # Rows are sorted, so the first one waiting is the nearest.
            at = waiting[going].argmax(axis=1)
            waiting[going, at] = False
            following = links[places[going, at]]
            new = ~seen[going[:, None], following]
            seen[going[:, None], following] = True
            row, column = np.nonzero(new)
            near = np.full(new.shape, -np.inf, np.float32)
            near[row, column] = np.einsum("ij,ij->i", self.points[following[row, column]], queries[going[row]])
            near_all = np.hstack([nearness[going], near])
            order = np.argsort(-near_all, axis=1, kind="stable")[:, :beam]
            nearness[going] = np.take_along_axis(near_all, order, 1)
            places[going] = np.take_along_axis(np.hstack([places[going], following]), order, 1)
            waiting[going] = np.take_along_axis(np.hstack([waiting[going], new]), order, 1)
            going = going[waiting[going].any(axis=1)]
        return places, nearness

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Places of up to ``beam`` points near each query, nearest first, then -1."""
        places, nearness = self._walk(0, queries, self._entry(queries, 0), beam)
        return np.where(nearness > -np.inf, places, -1)


def _nearest(places: np.ndarray, nearness: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-nearness, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(places, order, 1), np.take_along_axis(nearness, order, 1)


class ShardGraph:
    """A shard's vectors, their ids, and the graph of its distinct vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rows: pa.Table | None = None) -> None:
        order = np.random.default_rng(0).permutation(len(ids))
        _, first, copy_of = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
        # Distinct vectors in random order, so that every layer is a random choice of them.
        rank = np.argsort(np.argsort(first))
        self.vectors = vectors[order][np.sort(first)].astype(np.float64)
        by_vector = np.lexsort((ids[order], rank[copy_of.ravel()]))
        self.ids = ids[order][by_vector]
        self.starts = np.searchsorted(rank[copy_of.ravel()][by_vector], np.arange(len(first) + 1))
        lengths = np.linalg.norm(self.vectors / np.abs(self.vectors).max(), axis=1)
        # One more component makes all points equally long.  The nearest point to a query without
        # it is then the vector with the largest inner product.
        points = self.vectors / np.abs(self.vectors).max() / lengths.max()
        last = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        self.graph = LayeredGraph(np.hstack([points, last[:, None]]).astype(np.float32))

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, and ids and exact scores of the k best vectors found for each."""
        found = []
        for start in range(0, len(queries), AT_ONCE):
            asked = queries[start : start + AT_ONCE].astype(np.float64)
            directions = asked / np.abs(asked).max(axis=1, keepdims=True)
            directions = np.hstack([directions, np.zeros((len(asked), 1))]).astype(np.float32)
            places = self.graph.search(directions, max(BEAM, 2 * k))
            scores = (self.vectors[places] * asked[:, None, :]).sum(axis=2)
            for own, met, exact in zip(own_ids[start : start + AT_ONCE], places, scores):
                # No more than k + 1 copies of a vector can be needed, one being the query's own.
                lists = [self.ids[self.starts[i] : min(self.starts[i + 1], self.starts[i] + k + 1)] for i in met[met >= 0]]
                ids, exact = np.concatenate(lists), np.repeat(exact[met >= 0], [len(ids) for ids in lists])
                ids, exact = ids[ids != own], exact[ids != own]
                order = np.lexsort((ids, -exact))[:k]
                found.append((np.full(len(order), own), ids[order], exact[order]))
        return tuple(map(np.concatenate, zip(*found)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query up to k vectors with the largest inner product, other than its own id.

    Both tables have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score,
    the inner product in double precision; ties go to smaller ids.  The search is
    approximate: on clustered vectors it finds over nine in ten of the true nearest.  Vectors
    that are null, empty, zero or hold null or non-finite components take no part.  Repeated
    ids count once, and other columns are ignored.  A query gets fewer rows if there are
    fewer vectors as long as itself, and none if there are none.
    """
    sound = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    vectors, queries = (rows.where(sound).select("vec_id", F.col("embedding").alias("values")) for rows in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("values").alias("values"))

    def answer(shard: ShardGraph, ids: np.ndarray, asked: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, shard.search(asked, ids, k))), ["query_id", "vec_id", "score"])

    found = answer_by_shard(vectors, queries, SHARD_ROWS, ShardGraph, answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_nearest(spark, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
