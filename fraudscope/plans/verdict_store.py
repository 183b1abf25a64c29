"""The stored current-verdict table, one row per email.

A merge rewrites only the buckets of the emails it brings, and one that dies half-way leaves
the table as it was.  Because the merge rule is idempotent, merging the same runs again, or in
a different grouping, leaves the table's rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudscope.operators.verdicts import VERDICT_COLUMNS, current_verdicts
from fraudscope.schema import EMAIL
from fraudscope.sources.keyed_store import KeyedStore, StoredTable

VERDICT_SCHEMA = "customerEmail string, verdict string, model_name string, scored_at timestamp"
CURRENT = StoredTable("verdicts", VERDICT_SCHEMA, (EMAIL,), current_verdicts)


def read_current(spark, root: str) -> DataFrame:
    """The current verdict of every email; empty if nothing has been merged."""
    return KeyedStore(spark, root).read(CURRENT)


def merge_batch(batch: DataFrame, root: str) -> None:
    """Merges verdict rows into the stored table."""
    store = KeyedStore(batch.sparkSession, root)
    store.merge(CURRENT, batch.select(*VERDICT_COLUMNS))
    store.commit()


def upsert_runs(runs: DataFrame, root: str) -> DataFrame:
    """Merges scoring runs into the table at ``root`` and returns the current table."""
    merge_batch(runs, root)
    return read_current(runs.sparkSession, root)
