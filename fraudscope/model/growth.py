"""Growing random forests on large tables.

MLlib adds every row to the statistics of every tree one value at a time.  ``FastForestClassifier``
takes the same settings and gives the same kind of model, but each task counts a whole partition
at once with numpy.  All trees grow together, one level a job:

- each feature is cut into at most ``maxBins`` bins, so that a row takes one byte per feature;
- tasks count the labels in each bin of the features that an open node may be split by;
- Spark adds these counts up by node, and the best split of each node follows from them.

Only cuts, node tables and splits pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import fresh_shared_path
from fraudscope.sources import storage

#: Rows from which the borders between bins are taken; every row is counted in these bins.
ROWS_FOR_CUTS = 50_000
#: Nodes whose counts travel together.
NODES_TOGETHER = 256
#: Least decrease of impurity that is more than a rounding error.
LEAST_GAIN = 1e-12
#: How often a bootstrap sample holds a row, for each of 65,536 equally likely draws (Poisson with mean 1).
COPIES = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 9)])), (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)

NODE = np.dtype([("tree", "i4"), ("labels", "f8", 2), ("gain", "f8"), ("feature", "i2"), ("cut", "i2"), ("left", "i8")])
SPLIT = np.dtype([("labels", "f8", 2), ("left", "f8", 2), ("gain", "f8"), ("feature", "i2"), ("cut", "i2")])


def cuts_between(values: np.ndarray, bins: int) -> np.ndarray:
    """Borders that deal ``values`` into at most ``bins`` bins, as even as values that occur often allow.

    Values that differ by rounding errors count as one.
    """
    found, counts = np.unique(values.astype(np.float32).astype(float), return_counts=True)
    middles = (found[1:] + found[:-1]) / 2
    if len(found) <= bins:
        return middles
    chosen, held, left = [], 0, len(values)
    for i, count in enumerate(counts[:-1].tolist()):
        held += count
        if held * bins >= left:
            chosen.append(i)
            held, left, bins = 0, left - held, bins - 1
    return middles[chosen]


def best_splits(counts: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The split of each node with the largest decrease of Gini impurity.

    ``counts`` has the rows by node, candidate feature, bin and label.
    """
    left = counts.cumsum(axis=2, dtype=float)
    total = left[:, :1, -1:]
    right = total - left

    def purity(labels: np.ndarray) -> np.ndarray:
        return (labels**2).sum(axis=-1) / np.maximum(labels.sum(axis=-1), 1)

    gains = (purity(left) + purity(right) - purity(total)) / np.maximum(total.sum(axis=-1), 1)
    nodes = np.arange(len(counts))
    feature, cut = np.divmod(gains.reshape(len(counts), -1).argmax(axis=1), counts.shape[2])
    found = np.zeros(len(counts), SPLIT)
    found["labels"], found["left"], found["gain"] = total[:, 0, 0], left[nodes, feature, cut], gains[nodes, feature, cut]
    found["feature"], found["cut"] = candidates[nodes, feature], cut
    return found


def count_labels(part: int, bins: np.ndarray, labels: np.ndarray, plan: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of one partition for the open nodes, as (first node, counts) for ``NODES_TOGETHER`` nodes at a time."""
    width, candidates, is_open, n_bins = bins.shape[1], plan["candidates"], plan["open"], plan["bins"]
    values = bins.ravel()
    for tree, (first, end) in enumerate(zip(plan["first"], plan["first"][1:])):
        if first == end:
            continue
        copies = COPIES[np.random.default_rng([plan["seed"], tree, part]).integers(0, 65_536, len(labels), np.uint16)]
        rows = np.flatnonzero(copies)
        start, node = rows * width, np.full(len(rows), tree)
        for feature, cut, left in plan["levels"]:
            node = left[node] + (values[start + feature[node]] > cut[node])
        place = is_open[node]
        live = np.flatnonzero(place >= 0)
        rows, start, place = rows[live], start[live], place[live]
        weight, cell = copies[rows].astype(float), (place - first) * (2 * n_bins) + labels[rows]
        size = (end - first) * 2 * n_bins
        counts = [
            np.bincount(cell + 2 * values[start + chosen[place]].astype(int), weight, size).astype(np.uint32).reshape(-1, n_bins, 2)
            for chosen in candidates.T
        ]
        for at in range(0, end - first, NODES_TOGETHER):
            some = np.stack([c[at : at + NODES_TOGETHER] for c in counts], axis=1)
            yield int(first + at), some.astype(np.min_scalar_type(some.max()))


def _added(pairs: Iterator[tuple[int, np.ndarray]], candidates: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    sums: dict[int, np.ndarray] = {}
    for first, counts in pairs:
        sums[first] = sums[first] + counts if first in sums else counts.astype(np.int64)
    for first, counts in sums.items():
        yield first, best_splits(counts, candidates[first : first + len(counts)])


def _binned(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """One row per partition, with the bins and labels of all its rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, labels = [], []
        for batch in batches:
            values = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
            bins.append(np.stack([np.searchsorted(c, values[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8).tobytes())
            labels.append(batch["label"].to_numpy(zero_copy_only=False).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_pydict({"bins": [b"".join(bins)], "labels": [b"".join(labels)]})

    return rows.mapInArrow(pack, "bins binary, labels binary")


def grow(rows: DataFrame, cuts: list[np.ndarray], n_trees: int, max_depth: int, per_split: int, seed: int) -> list[np.ndarray]:
    """The nodes of all trees, level by level; ``left`` is a split node's left child on the next level, followed by the right one.

    ``rows`` has ``features``, an array, and the 0/1 ``label``.  A leaf's ``left`` is the number of nodes on the next level.
    """
    context, width = rows.sparkSession.sparkContext, len(cuts)
    n_bins = max(map(len, cuts)) + 1
    packed = _binned(rows, cuts).rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    roots = np.zeros(n_trees, NODE)
    roots["tree"], roots["labels"] = np.arange(n_trees), 1
    levels = [roots]
    try:
        for depth in range(max_depth):
            nodes = levels[-1]
            opened = np.flatnonzero(nodes["labels"].min(axis=1) > 0)
            if not len(opened):
                break
            places = np.full(len(nodes) + 1, -1)
            places[opened] = np.arange(len(opened))
            draws = np.random.default_rng([seed, depth]).random((len(opened), width))
            candidates = np.argsort(draws, axis=1)[:, :per_split]
            # Behind the last node of a level stands one for rows that have reached a leaf before.
            ended = [np.append(level, np.array([(0, (0, 0), 0, 0, 255, len(after))], NODE)) for level, after in zip(levels, levels[1:])]
            plan = context.broadcast(
                {
                    "levels": [(level["feature"], level["cut"], level["left"]) for level in ended],
                    "first": np.searchsorted(nodes["tree"][opened], np.arange(n_trees + 1)),
                    "open": places,
                    "candidates": candidates,
                    "bins": n_bins,
                    "seed": seed,
                }
            )

            def count(part: int, blocks: Iterator[tuple[bytes, bytes]], plan=plan) -> Iterator[tuple[int, np.ndarray]]:
                for bins, labels in blocks:
                    yield from count_labels(part, np.frombuffer(bins, np.uint8).reshape(-1, width), np.frombuffer(labels, np.uint8), plan.value)

            counted = packed.mapPartitionsWithIndex(count).partitionBy(packed.getNumPartitions(), lambda first: first // NODES_TOGETHER)
            found = counted.mapPartitions(lambda pairs, plan=plan: _added(pairs, plan.value["candidates"])).collect()
            plan.destroy()
            splits = np.concatenate([part for _, part in sorted(found, key=lambda pair: pair[0])])
            nodes["labels"][opened] = splits["labels"]
            useful = splits["gain"] > LEAST_GAIN
            parents, splits = opened[useful], splits[useful]
            children = np.zeros(2 * len(parents), NODE)
            children["tree"] = np.repeat(nodes["tree"][parents], 2)
            children["labels"] = np.stack([splits["left"], splits["labels"] - splits["left"]], axis=1).reshape(-1, 2)
            nodes["left"], nodes["cut"] = len(children), 255
            nodes["left"][parents] = 2 * np.arange(len(parents))
            for name in ("gain", "feature", "cut"):
                nodes[name][parents] = splits[name]
            levels.append(children)
    finally:
        packed.unpersist()
    levels[-1]["left"] = 0
    return levels


def _without_idle_splits(levels: list[np.ndarray]) -> list[np.ndarray]:
    """Whether each node is a split, once splits between leaves of the same prediction are taken back, as MLlib does."""
    split = [level["left"] < len(after) for level, after in zip(levels, levels[1:])] + [np.zeros(len(levels[-1]), bool)]
    for level, after, is_split, later in reversed(list(zip(levels, levels[1:], split, split[1:]))):
        parents = np.flatnonzero(is_split)
        left = level["left"][parents]
        fraud = after["labels"][:, 1] > after["labels"][:, 0]
        is_split[parents[~later[left] & ~later[left + 1] & (fraud[left] == fraud[left + 1])]] = False
    return split


def node_table(levels: list[np.ndarray], cuts: list[np.ndarray]) -> pa.Table:
    """The trees' nodes, numbered from the root down within each tree."""
    split, reached, starts = _without_idle_splits(levels), [np.ones(len(levels[0]), bool)], np.cumsum([0, *map(len, levels)])
    for level, is_split, after in zip(levels, split, levels[1:]):
        is_split &= reached[-1]
        below = np.zeros(len(after), bool)
        below[level["left"][is_split]] = below[level["left"][is_split] + 1] = True
        reached.append(below)
    nodes, is_split, kept = np.concatenate(levels), np.concatenate(split), np.flatnonzero(np.concatenate(reached))
    left = nodes["left"] + np.repeat(starts[1:], list(map(len, levels)))
    kept = kept[np.argsort(nodes["tree"][kept], kind="stable")]
    number = np.zeros(len(nodes) + 2, int)
    number[kept] = np.arange(len(kept)) - np.searchsorted(nodes["tree"][kept], nodes["tree"][kept])
    nodes, is_split, left = nodes[kept], is_split[kept], np.where(is_split, left, 0)[kept]
    labels = nodes["labels"]
    rows = labels.sum(axis=1)
    thresholds = np.zeros((len(cuts), max(map(len, cuts)) + 1))
    for feature, borders in enumerate(cuts):
        thresholds[feature, : len(borders)] = borders
    return pa.table(
        {
            "tree": nodes["tree"],
            "id": number[kept].astype("i4"),
            "legitimate": labels[:, 0],
            "fraudulent": labels[:, 1],
            "impurity": 1 - (labels**2).sum(axis=1) / np.maximum(rows, 1) ** 2,
            "gain": np.where(is_split, nodes["gain"], -1.0),
            "left": np.where(is_split, number[left], -1).astype("i4"),
            "right": np.where(is_split, number[left + 1], -1).astype("i4"),
            "feature": np.where(is_split, nodes["feature"], -1).astype("i4"),
            "threshold": thresholds[nodes["feature"], np.where(is_split, nodes["cut"], 0)],
        }
    )


class FastForestClassifier(RandomForestClassifier):
    """MLlib's random forest for 0/1 labels and continuous features, grown as this module describes.

    It heeds numTrees, maxDepth, maxBins (at most 256), seed and a number as featureSubsetStrategy;
    trees use Gini impurity and bootstrap samples as large as the table.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        spark, label, features = dataset.sparkSession, self.getLabelCol(), self.getFeaturesCol()
        rows = dataset.select(vector_to_array(features).alias("features"), F.col(label).cast("double").alias("label"))
        share = min(1.0, ROWS_FOR_CUTS / max(rows.count(), 1))
        some = rows.select("features").sample(share, seed=self.getSeed()) if share < 1 else rows.select("features")
        values = np.stack(some.toArrow()["features"].to_numpy())
        cuts = [cuts_between(column, self.getMaxBins()) for column in values.T]
        levels = grow(rows, cuts, self.getNumTrees(), self.getMaxDepth(), int(self.getFeatureSubsetStrategy()), self.getSeed())
        # A forest of two rows has all that a saved model needs besides the nodes.
        ends = [(float(y), Vectors.dense([float(y)] * len(cuts))) for y in (0, 1)]
        small = super()._fit(spark.createDataFrame(ends, [label, features]))
        return _with_nodes(small, spark.createDataFrame(node_table(levels, cuts)))


def _with_nodes(model: RandomForestClassificationModel, nodes: DataFrame) -> RandomForestClassificationModel:
    """The model with other trees, by way of MLlib's format for saved models."""
    spark = nodes.sparkSession
    path = fresh_shared_path(spark, "forests")
    model.save(path)
    schema = spark.read.parquet(f"{path}/data").schema
    borders = F.when(F.col("left") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    node = F.struct(
        "id",
        (F.col("fraudulent") > F.col("legitimate")).cast("double").alias("prediction"),
        "impurity",
        F.array("legitimate", "fraudulent").alias("impurityStats"),
        (F.col("legitimate") + F.col("fraudulent")).cast("long").alias("rawCount"),
        "gain",
        F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"),
        F.struct(F.col("feature").alias("featureIndex"), borders.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"),
    )
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).to(schema).write.mode("overwrite").parquet(f"{path}/data")
    try:
        return RandomForestClassificationModel.load(path)
    finally:
        storage.remove(spark, path)
