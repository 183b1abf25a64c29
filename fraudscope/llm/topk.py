"""Exact top-k search by inner product over an impact-ordered index.

Each shard of the index keeps, per component, postings of the vectors that have a value
there, cut into segments by quantised impact (the value's size).  A block of queries adds
up the segments from the highest impact down.  After each level, the rest can change a
score by a known amount at most.  Work stops when this proves all but a few vectors
out; the possible members left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.shards import answer_by_shard
from fraudscope.llm.vectors import finite

TOP = 20
SCALE = 64
#: Vectors in one shard of the index, and queries scored at a time.
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 128
#: Possible members per query, as a multiple of k, that are few enough to be scored exactly.
FEW = 4


class ImpactIndex:
    """Postings of one shard's integer vectors by impact level and component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        sizes = np.abs(self.vectors)
        # Level n holds values of at least 2 ** (n / 2) and below that of the next level.
        levels = np.where(sizes > 0, np.floor(2 * np.log2(np.maximum(sizes, 1))), -1).astype(int)
        self.segments = []
        for level in np.unique(levels[levels >= 0])[::-1]:
            postings = []
            for component in range(vectors.shape[1]):
                places = np.flatnonzero(levels[:, component] == level)
                if len(places):
                    postings.append((component, places, self.vectors[places, component]))
            rest = np.sqrt(np.where(levels < level, self.vectors**2, 0).sum(1))
            self.segments.append((postings, rest))

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query its number, and ids and exact scores of its k best vectors, ties to smaller ids."""
        k = min(k, len(self.ids))
        queries = queries.astype(np.float64)
        lengths = np.linalg.norm(queries, axis=1)
        scores = np.zeros((len(self.ids), len(queries)), np.float32)
        weights = np.ascontiguousarray(queries.T, dtype=np.float32)
        # Sums in single precision may be off by this much; the exact scores are not.
        rounding = 1e-4 * (1 + lengths * np.sqrt((self.vectors**2).sum(1).max(initial=0)))
        # One more than k, since the query's own row may be among them.
        wanted = min(k + 1, len(self.ids))
        possible = np.ones(scores.shape, bool)
        for postings, rest in self.segments:
            for component, places, values in postings:
                scores[places] += values.astype(np.float32)[:, None] * weights[component]
            if np.median(rest) * 4 > np.sqrt((self.vectors**2).sum(1).max()):
                continue  # too much is left for a proof
            # By Cauchy-Schwarz, what is left of a vector changes its score by this much at most.
            slack = rest[:, None] * lengths + rounding
            low = np.partition(scores - slack, len(self.ids) - wanted, axis=0)[len(self.ids) - wanted]
            possible = scores + slack >= low
            if possible.sum() <= FEW * wanted * len(queries):
                break
        for q in range(len(queries)):
            members = np.flatnonzero(possible[:, q] & (self.ids != own_ids[q]))
            exact = self.vectors[members] @ queries[q]
            best = np.argsort(-exact, kind="stable")[:k]
            yield q, self.ids[members[best]], exact[best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the k vectors with the highest inner product, other than its own id.

    Both have vec_id and values, an array of integers without nulls; sums must stay below
    2 ** 53.  Returns query_id, rank (from 1), vec_id and score; ties go to smaller ids, and
    a query gets fewer rows if there are fewer vectors as long as itself.

    Every query visits every shard, so the queries' rows are copied once per shard.
    """

    def searched(index: ImpactIndex, ids: np.ndarray, values: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
        columns = []
        for start in range(0, len(ids), QUERIES_AT_ONCE):
            own = ids[start : start + QUERIES_AT_ONCE]
            for q, best, exact in index.search(values[start : start + QUERIES_AT_ONCE], own, k):
                columns.append((np.full(len(best), own[q]), best, exact.astype(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*columns)], ["query_id", "vec_id", "score"])

    vectors, queries = (rows.select("vec_id", "values") for rows in (vectors, queries))
    build = lambda ids, values, rows: ImpactIndex(ids, values)
    best = answer_by_shard(vectors, queries, SHARD_ROWS, build, searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 best matches, by scaled integer components, of every twentieth embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite(F.col("embedding")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = embeddings.select("vec_id", values.alias("values"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
