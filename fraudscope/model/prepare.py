"""Model input preparation: scaling, label/feature separation, exact seeded
splits and stratified folds.

Exact sizes need exact ranks.  ``exact_rank`` gives each row its 0-based
position in a total order (optionally within a group) without a global
single-partition window: rows are range-partitioned on the order, each
partition ranks its own rows, and small per-partition counts (one number per
partition and group) become offsets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.schema import FEATURES, LABEL
from fraudscope.session import ensure_checkpoint_dir

SPLIT_SEED = 42
TEST_FRACTION = 0.2
#: Most keys that are brought to the driver and sorted there to find the one at a rank.
FEW_KEYS = 1000


def labelled(matrix: DataFrame) -> DataFrame:
    """Feature-matrix rows whose label is known."""
    return matrix.where(F.col(LABEL).isNotNull())


def scaling_stats(matrix: DataFrame, columns: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Population mean and standard deviation of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = matrix.agg(*aggs).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns}


def _z_scores(stats: dict[str, tuple[float, float]], prefix: str = "") -> list[str]:
    return [
        f"(CAST(`{c}` AS DOUBLE) - {float(mean)!r}D) / {float(sd if sd else 1.0)!r}D AS `{prefix}{c}`"
        for c, (mean, sd) in stats.items()
    ]


def scaler_stage(stats: dict[str, tuple[float, float]], prefix: str) -> SQLTransformer:
    """A pipeline stage that adds frozen z-scores, (x - mean) / sd with sd 0 treated as 1, as ``prefix`` columns.

    Being a SQL statement with literal constants, it is saved and loaded with
    the model, so scoring always uses the training statistics.
    """
    return SQLTransformer(statement=f"SELECT *, {', '.join(_z_scores(stats, prefix))} FROM __THIS__")


def standardize(matrix: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """account_id, the unscaled label and the z-scored features (statistics over all rows)."""
    return matrix.selectExpr("account_id", LABEL, *_z_scores(scaling_stats(matrix, columns)))


def separate_xy(matrix: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """account_id, 0/1 label and the features as an array of doubles, labelled rows only."""
    return labelled(matrix).select(
        "account_id",
        F.col(LABEL).cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in columns]).alias("features"),
    )


def exact_rank(df: DataFrame, order: list[str], group: str | list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Adds ``_rank``: the row's 0-based position by ``order`` (within ``group``).

    If a row stands for several, ``weight`` names the column that says how many.

    ``order`` must be unique within a group.  The range partitioning is
    checkpointed so that counting and ranking see the same partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    gcols = [group] if isinstance(group, str) else list(group or [])
    ranged = (
        df.repartitionByRange(n_parts, *gcols, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    size = F.col(weight) if weight else F.lit(1)
    counts = ranged.groupBy("_part", *gcols).agg(F.sum(size).alias("_n"))
    spec = Window.partitionBy(*gcols).orderBy("_part") if gcols else Window.orderBy("_part")
    # ``counts`` has one row per partition and group, so this window is tiny.
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy("_part", *gcols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("_local", F.sum(size).over(local) - size)
    # One offset per (partition, group): bounded by the partition count, so broadcast.
    return (
        ranked.join(F.broadcast(offsets), ["_part", *gcols])
        .withColumn("_rank", F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )


def split_key(seed: int) -> F.Column:
    """The seeded pseudo-random order of accounts: md5 of seed and account_id."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("account_id").cast("string")))


def key_at(keys: DataFrame, rank: int) -> str:
    """The ``_key``, a hexadecimal digest, at a 0-based rank.

    Keys are counted by their first digits, and then only those that begin like the wanted
    one by some more, so that they are never sorted or shuffled.
    """
    start = ""
    while True:
        longer = F.substring("_key", 1, len(start) + 3).alias("start")
        counts = keys.where(F.col("_key").startswith(start)).groupBy(longer).count().collect()
        for start, n in sorted(counts):
            if rank < n:
                break
            rank -= n
        if n <= FEW_KEYS:
            return sorted(row["_key"] for row in keys.where(F.col("_key").startswith(start)).collect())[rank]
        if len(start) >= 32:
            return start


def train_test_split(
    matrix: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Labelled rows with ``subset`` = 'test' for exactly ceil(test_fraction n) of them.

    The draw is a seeded hash of account_id, so it does not depend on how the
    input is partitioned or ordered; it is neither stratified nor grouped by email.
    The last key drawn tells for every row where it belongs.
    """
    rows = labelled(matrix).withColumn("_key", split_key(seed))
    ensure_checkpoint_dir(matrix.sparkSession)
    keys = rows.select("_key").checkpoint()
    n_test = math.ceil(test_fraction * keys.count())
    in_test = F.col("_key") <= F.lit(key_at(keys, n_test - 1) if n_test else "")
    return rows.withColumn("subset", F.when(in_test, F.lit("test")).otherwise(F.lit("train"))).drop("_key")


def stratified_folds(matrix: DataFrame, n_folds: int = 3) -> DataFrame:
    """Labelled rows with ``fold`` (0-based), stratified by label and not shuffled.

    Accounts are taken in account_id order.  Fold sizes per class follow the
    usual even allocation: the labels sorted by class are dealt round-robin
    into folds, and each fold takes that many of each class, in order.
    """
    rows = labelled(matrix).withColumn("_y", F.col(LABEL).cast("int"))
    ranked = exact_rank(rows, ["account_id"], group="_y")
    class_counts = {r["_y"]: r["n"] for r in rows.groupBy("_y").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Position of each class's block in the label-sorted order, then the dealt counts.
    starts, pos = {}, 0
    for y in sorted(class_counts):
        starts[y] = pos
        pos += class_counts[y]
    fold_expr = None
    for y, n_y in class_counts.items():
        bounds, upto = [], 0
        for f in range(n_folds):
            first = (f - starts[y]) % n_folds
            dealt = len(range(first, n_y, n_folds)) if n_y > 0 else 0
            upto += dealt
            bounds.append(upto)
        cls_fold = None
        for f in reversed(range(n_folds)):
            cls_fold = F.when(F.col("_rank") < bounds[f], F.lit(f)).otherwise(
                cls_fold if cls_fold is not None else F.lit(n_folds - 1)
            )
        cond = F.col("_y") == y
        fold_expr = F.when(cond, cls_fold) if fold_expr is None else fold_expr.when(cond, cls_fold)
    return ranked.withColumn("fold", fold_expr).drop("_y")


def random_folds(accounts: DataFrame, n_folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """The accounts with a ``fold`` drawn without regard to anything else; sizes differ by at most 1."""
    keys = exact_rank(accounts.select("account_id", split_key(seed).alias("_key")), ["_key"])
    return accounts.join(keys.select("account_id", (F.col("_rank") % n_folds).cast("int").alias("fold")), "account_id")


def linked_folds(clusters: DataFrame, n_folds: int = 3) -> DataFrame:
    """Accounts with component_id and a ``fold`` that all accounts of a component share.

    Clusters are dealt to the folds in turn, largest first.  Each fold's next cluster is then
    no larger than what another fold got just before, so that sizes differ by no more than
    the largest cluster.
    """
    sizes = clusters.groupBy("component_id").agg((-F.count(F.lit(1))).alias("_order"))
    dealt = exact_rank(sizes, ["_order", "component_id"])
    return clusters.join(dealt.select("component_id", (F.col("_rank") % n_folds).cast("int").alias("fold")), "component_id").select(
        *clusters.columns, "fold"
    )


# Reference SQL (DuckDB) for the split: the same md5 order, cut at ceil(0.2 n).
def _split_sql() -> str:
    from fraudscope.operators.features import FEATURE_MATRIX_SQL

    return f"""
WITH fm AS ({FEATURE_MATRIX_SQL}),
lab AS (SELECT account_id FROM fm WHERE fraudulent IS NOT NULL),
ranked AS (SELECT account_id,
                  row_number() OVER (ORDER BY md5('{SPLIT_SEED}:' || account_id::VARCHAR), account_id) AS rn,
                  count(*) OVER () AS n
           FROM lab)
SELECT account_id, CASE WHEN rn <= ceil({TEST_FRACTION} * n) THEN 'test' ELSE 'train' END AS subset
FROM ranked
"""


TRAIN_TEST_SPLIT_SQL = _split_sql()
