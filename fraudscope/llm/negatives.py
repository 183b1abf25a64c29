"""Mines hard negatives: vectors of another label that are nearly as close as a positive.

Every shard of the vectors is stored by columns.  An anchor reads them in the order of its
own largest components.  After each few columns, the smallest and largest values of those
not yet read bound every score, and vectors that can no longer be among the results leave
the candidate bitmap.  The few that stay are read to the end, so that results are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.common import written
from fraudscope.llm.shards import answer_by_shard
from fraudscope.llm.vectors import finite

POSITIVES = 5
NEGATIVES = 5
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 80, 100
SCALE = 256
SHARD_ROWS = 8192
#: Columns read between two looks at the bounds.
COLUMNS_AT_ONCE = 8


class VerticalScan:
    """The integer vectors of a shard by columns, with the extremes of each column."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rows: pa.Table) -> None:
        self.ids, self.labels = ids, rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(vectors.T, dtype=np.float64)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: np.ndarray, possible: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the vectors that stay in the bitmap ``possible``.

        ``needed`` tells from the least and greatest score that each candidate can still
        reach which of them to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the columns after the first n can add at least and at most.
        least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(self.ids))
        for start in range(0, len(order), COLUMNS_AT_ONCE):
            dimensions = order[start : start + COLUMNS_AT_ONCE]
            places = np.flatnonzero(possible)
            if not len(places):
                break
            read = self.columns[dimensions] if len(places) == len(scores) else self.columns[np.ix_(dimensions, places)]
            scores[places] += anchor[dimensions] @ read
            done = start + len(dimensions)
            possible[places] = needed(scores[places] + least[done], scores[places] + most[done])
        places = np.flatnonzero(possible)
        return places, scores[places]


def not_beaten(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Which candidates may be among the k highest, given bounds of each score."""
    return high >= np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else np.ones(len(low), bool)


def best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest scores are, ties to earlier places."""
    return np.lexsort((places, -scores))[:k]


def _positives(scan: VerticalScan, ids: np.ndarray, anchors: np.ndarray, rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    found = []
    for own, anchor, label in zip(ids.tolist(), anchors.astype(np.float64), rows["label"].to_numpy()):
        same = (scan.labels == label) & (scan.ids != own)
        places, scores = scan.scores(anchor, same, lambda low, high: not_beaten(low, high, k))
        found += [(own, scan.ids[places[i]], int(scores[i])) for i in best(places, scores, k)]
    return _records(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(scan: VerticalScan, ids: np.ndarray, anchors: np.ndarray, rows: pa.RecordBatch, k: int, percent: tuple[int, int]) -> pa.RecordBatch:
    found = []
    for own, anchor, label, positives in zip(ids.tolist(), anchors.astype(np.float64), rows["label"].to_numpy(), rows["positives"].to_pylist()):
        # Whole numbers s with percent[0] * positive <= 100 * s <= percent[1] * positive.
        windows = {(-(-percent[0] * p["positive_score"] // 100), percent[1] * p["positive_score"] // 100) for p in positives}

        def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(low), bool)
            for first, last in windows:
                may = (high >= first) & (low <= last)
                inside = low[may & (low >= first) & (high <= last)]
                if len(inside) > k:
                    may &= high >= np.partition(inside, len(inside) - k)[len(inside) - k]
                keep |= may
            return keep

        places, scores = scan.scores(anchor, scan.labels != label, needed)
        for p in positives:
            fits = np.flatnonzero((100 * scores >= percent[0] * p["positive_score"]) & (100 * scores <= percent[1] * p["positive_score"]))
            chosen = fits[best(places[fits], scores[fits], k)]
            found += [(own, p["positive_id"], scan.ids[places[i]], p["positive_score"], int(scores[i])) for i in chosen]
    return _records(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _records(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = POSITIVES,
    n_negatives: int = NEGATIVES,
    percent: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the hardest negatives.

    Both tables have vec_id, values (an array of integers without nulls) and label; sums of
    products must stay below 2 ** 53.  An anchor's positives are the ``n_positives`` other
    vectors of its label with the highest inner product.  The negatives of a positive are the
    ``n_negatives`` highest-scoring vectors of other labels whose score is within ``percent``
    of the positive's.  Ties go to smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null label or null or empty values take no part, repeated ids
    count once, other columns are ignored, and an empty table gives no rows.
    """
    usable = F.col("label").isNotNull() & (F.size("values") > 0)
    vectors, anchors = (rows.where(usable).select("vec_id", "values", "label") for rows in (vectors, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("values", "label")).alias("row")).select("vec_id", "row.values", "row.label")

    near = answer_by_shard(
        vectors, anchors, SHARD_ROWS, VerticalScan, lambda *asked: _positives(*asked, n_positives), "anchor_id long, positive_id long, positive_score long"
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        near.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= n_positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    asking = written(anchors.join(positives, "vec_id"), "anchors")
    far = answer_by_shard(
        vectors,
        asking,
        SHARD_ROWS,
        VerticalScan,
        lambda *asked: _negatives(*asked, n_negatives, percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        far.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )



def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """The finite embeddings with whole-number ``values``, floor(scale * component); other columns stay."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(finite(F.col("embedding"))).withColumn("values", values).drop("embedding")
