"""Helpers shared by the text operators: bounded samples, Arrow batches, written tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.session import fresh_shared_path

#: Bytes of an Arrow batch that a task turns into Python objects at a time.
SLICE_BYTES = 2**21


def held_out(doc_id: Column) -> Column:
    """The fold kept for evaluation: a quarter of all ids, by checksum."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` distinct keys, chosen by hash, so that a rerun takes the same ones."""
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.orderBy(F.xxhash64(key), key).limit(size)


def free_name(rows: DataFrame, name: str) -> str:
    """The name, lengthened until no column has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(rows: DataFrame, name: str) -> DataFrame:
    """Writes the rows to a new table in the shared checkpoint folder and reads them back.

    This cuts the lineage: a lost executor repeats only what follows.
    """
    spark = rows.sparkSession
    path = fresh_shared_path(spark, "llm", name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that about ``size`` bytes at most are Python objects at once, or else one row."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one after another; null counts as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))
