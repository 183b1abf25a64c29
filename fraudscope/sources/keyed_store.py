"""Tables on shared storage that grow batch by batch and change together.

A table with keys lies in buckets by a hash of them.  A merge reads and rewrites only the
buckets that its rows fall in, and buckets are split once they have grown large, so that the
work of a batch follows the batch and not what came before.  Rows of a table without keys
are only added.

All changes of a batch count from one commit on, a small file that names the current files of
every bucket and how far each stream has come.  Streams are told apart by the identity in
their checkpoint.  A batch that is run again changes nothing, and one of a stream that starts
anew is merged like any other.

A store has one writer at a time; the commit of a second one fails.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudscope.sources import storage

FIRST_BUCKETS = 8
#: Buckets are split into four when those just written are larger on average.
BUCKET_BYTES = 2**26


@dataclass(frozen=True)
class StoredTable:
    """``combine`` turns the old and new rows of some keys into their current ones."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows


class KeyedStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.made: set[str] = set()
        self.outdated: list[str] = []
        self.reload()

    def _path(self, *parts: object) -> str:
        return posixpath.join(self.root, *map(str, parts))

    def reload(self) -> None:
        """Goes back to the last commit."""
        self.commit_number = max(storage.committed_versions(self.spark, self.root), default=0)
        text = storage.read_text(self.spark, self._path("_commits", self.commit_number)) if self.commit_number else "{}"
        self.state = {"streams": {}, "tables": {}} | json.loads(text)
        self.replaced: list[str] = []

    def begin(self, stream: str, batch: int) -> bool:
        """Prepares for a stream's batch; false if the store has it already."""
        self.reload()
        return self.state["streams"].get(stream, -1) < batch

    def _bucket(self, table: StoredTable, count: int) -> F.Column:
        return F.pmod(F.xxhash64(*table.keys), F.lit(count)).cast("int")

    def _layout(self, table: StoredTable) -> dict:
        return self.state["tables"].get(table.name, {"buckets": FIRST_BUCKETS, "paths": {}, "split": False})

    def _touched(self, table: StoredTable, rows: DataFrame) -> set[str]:
        buckets = rows.select(self._bucket(table, self._layout(table)["buckets"])).distinct().collect()
        return {str(row[0]) for row in buckets}

    def read(self, table: StoredTable, near: DataFrame | None = None) -> DataFrame:
        """The table's rows with all changes so far.

        With ``near``, rows that have the table's keys, only the buckets that hold these are
        read.  The result can be read until the second commit after this call.
        """
        if not table.keys:
            if not storage.exists(self.spark, self._path(table.name)):
                return self.spark.createDataFrame([], table.schema)
            rows = self.spark.read.schema(f"{table.schema}, commit long").parquet(self._path(table.name))
            return rows.where(F.col("commit") <= self.commit_number).drop("commit")
        paths = self._layout(table)["paths"]
        wanted = paths.keys() if near is None else paths.keys() & self._touched(table, near)
        if not wanted:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(*(self._path(paths[bucket]) for bucket in sorted(wanted)))

    def append(self, table: StoredTable, rows: DataFrame) -> None:
        """Adds rows to a table without keys; they can be read after the commit."""
        rows = rows.to(StructType.fromDDL(table.schema))
        rows.write.mode("overwrite").parquet(self._path(table.name, f"commit={self.commit_number + 1}"))

    def merge(self, table: StoredTable, rows: DataFrame) -> None:
        """Combines rows with those stored under the same keys, once for each table and commit."""
        layout = self._layout(table)
        count, paths = layout["buckets"], dict(layout["paths"])
        if layout["split"]:
            before, count, replaced = self.read(table), 4 * count, set(paths)
        else:
            replaced = self._touched(table, rows)
            old = [self._path(paths[bucket]) for bucket in sorted(replaced & paths.keys())]
            before = self.spark.read.schema(table.schema).parquet(*old) if old else None
        schema = StructType.fromDDL(table.schema)
        rows = rows.to(schema)
        merged = table.combine(before.unionByName(rows) if before is not None else rows).to(schema)
        folder = posixpath.join(table.name, str(self.commit_number + 1))
        by_bucket = merged.withColumn("bucket", self._bucket(table, count)).repartition(count, "bucket")
        by_bucket.write.mode("overwrite").partitionBy("bucket").parquet(self._path(folder))
        self.replaced += [paths.pop(bucket) for bucket in replaced & paths.keys()]
        written = {name.partition("=")[2]: posixpath.join(folder, name) for name in storage.child_names(self.spark, self._path(folder)) if "=" in name}
        self.made.update(written.values())
        large = storage.size(self.spark, self._path(folder)) > BUCKET_BYTES * max(len(written), 1)
        self.state["tables"][table.name] = {"buckets": count, "paths": paths | written, "split": large}

    def commit(self, stream: str | None = None, batch: int = 0) -> None:
        """Makes all changes since the last commit count, as a stream's batch if it is named."""
        if stream is not None:
            self.state["streams"][stream] = batch
        self.commit_number += 1
        storage.write_text(self.spark, self._path("_commits", self.commit_number), json.dumps(self.state))
        # Only files made by this object are removed, and not before others have had time to read them.
        for path in self.outdated:
            if path in self.made:
                storage.remove(self.spark, self._path(path))
                self.made.discard(path)
        self.outdated, self.replaced = self.replaced, []


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The identity that Spark gave the stream whose progress ``checkpoint`` holds."""
    return json.loads(storage.read_text(spark, posixpath.join(checkpoint, "metadata")))["id"]
