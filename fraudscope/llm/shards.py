"""Lets a set of queries visit all vectors, one bounded shard after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.vectors import groups_of, matrix


def answer_by_shard(
    vectors: DataFrame,
    queries: DataFrame,
    shard_rows: int,
    build: Callable[[np.ndarray, np.ndarray, pa.Table], Any],
    answer: Callable[[Any, np.ndarray, np.ndarray, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """All answers that queries get from the shards that hold vectors as long as themselves.

    Both tables have vec_id, values (an array) and any further columns.  A task gathers the
    rows of one shard, about ``shard_rows``, and gives their ids, matrix and table to ``build``.
    What that returns goes to ``answer`` with the ids, matrix and rows of one Arrow batch of
    queries after another, so that the number of queries has no bound.  If vectors repeat an
    id, the smallest of them counts.
    """
    width = F.size("values")
    sizes = {row.width: row["count"] for row in vectors.groupBy(width.alias("width")).count().collect()}
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    shards = F.create_map(*(F.lit(x) for n, count in sizes.items() for x in (n, -(-count // shard_rows))))
    stored = vectors.select(width.alias("width"), F.pmod(F.xxhash64("vec_id"), shards[width]).cast("int").alias("shard"), F.lit(False).alias("asks"), "*")
    asking = queries.select(width.alias("width"), F.explode(F.sequence(F.lit(0), shards[width] - 1)).alias("shard"), F.lit(True).alias("asks"), "*")

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, index = None, [], None
        for key, rows in runs_of_key(batches, ["width", "shard", "asks"]):
            if key[:2] != at:
                at, waiting, index = key[:2], [], None
            if not key[2]:
                waiting.append(rows)
                continue
            if waiting:
                table = pa.Table.from_batches(waiting).combine_chunks()
                _, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
                table, waiting = table if len(first) == len(table) else table.take(first), []
                index = build(table["vec_id"].to_numpy(), matrix(table["values"].combine_chunks()), table)
            if index is not None:
                yield answer(index, rows["vec_id"].to_numpy(), matrix(rows["values"]), rows)

    both = stored.unionByName(asking, allowMissingColumns=True).repartition("width", "shard")
    rest = [name for name in both.columns if name not in ("width", "shard", "asks", "vec_id")]
    return both.sortWithinPartitions("width", "shard", "asks", "vec_id", *rest).mapInArrow(answered, schema)


def runs_of_key(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each batch cut where a key changes."""
    for batch in batches:
        for key, rows in groups_of(iter([batch]), keys):
            yield key, rows.to_batches()[0]
