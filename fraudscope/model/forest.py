"""The fraud model: frozen z-score scaling, feature assembly and a random forest,
saved and loaded together as one MLlib ``PipelineModel``.

Forest settings: 100 trees, Gini impurity, bootstrap samples, 4 candidate
features per split, seed 42.  MLlib's models need a depth cap (at most 30); the
training input is hash-partitioned on account_id into a number of partitions
that follows from its size, and sorted within them, because seeded
sampling depends on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.model.growth import FastForestClassifier
from fraudscope.model.prepare import scaler_stage, scaling_stats
from fraudscope.schema import FEATURES, LABEL
from fraudscope.sources import storage

N_TREES = 100
SEED = 42
FEATURES_PER_SPLIT = 4
#: Deep enough for these features; deeper trees take much longer and score no better.
MAX_DEPTH = 12
MAX_BINS = 32
SCALED = "scaled_"
#: Partitions of the smallest training sets, and the rows at which their number starts to grow.
FEWEST_PARTITIONS, FEW_ROWS = 8, 160_000


def partitions_for(rows: int) -> int:
    """How many partitions to train on; it follows from the rows alone, so that a fit is repeatable.

    At every level each partition sends statistics of all nodes, however few rows it has.  The
    number grows with the square root of the rows, so that these never outgrow the rows themselves.
    """
    return max(FEWEST_PARTITIONS, math.ceil(FEWEST_PARTITIONS * math.sqrt(rows / FEW_ROWS)))


def fit_input(train: DataFrame) -> DataFrame:
    """The training rows with ``label``, in partitions and an order that do not depend on the session."""
    return (
        train.withColumn("label", F.col(LABEL).cast("double"))
        .repartition(partitions_for(train.count()), "account_id")
        .sortWithinPartitions("account_id")
    )


def classifier(n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED) -> FastForestClassifier:
    """The unfitted random forest."""
    return FastForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy=str(FEATURES_PER_SPLIT),
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )


@contextmanager
def prepared(train: DataFrame, features: list[str] = FEATURES) -> Iterator[Callable[..., PipelineModel]]:
    """Learns scaling on ``train`` once; gives a function that fits an estimator on the scaled features.

    ``train`` holds account_id, the 0/1 label and the feature columns.  It stays in memory until
    the block ends, so that several models can be fitted on it, also side by side.
    """
    data = fit_input(train.select("account_id", LABEL, *features)).cache()
    try:
        n_classes = data.select("label").distinct().count()
        if n_classes < 2:
            raise ValueError("the training set holds only one class; a classifier needs both")
        scaling = [
            scaler_stage(scaling_stats(data, features), SCALED),
            VectorAssembler(inputCols=[SCALED + c for c in features], outputCol="features"),
        ]
        yield lambda estimator: Pipeline(stages=[*scaling, estimator]).fit(data)
    finally:
        data.unpersist()


def fit(train: DataFrame, estimator=None, features: list[str] = FEATURES, **forest_args) -> PipelineModel:
    """Learns scaling on ``train`` and fits the forest (or another ``estimator``) on the scaled features."""
    with prepared(train, features) as fit_scaled:
        return fit_scaled(estimator or classifier(**forest_args))


def predict(model: PipelineModel, matrix: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, the probability of class 1 and the predicted class."""
    scored = model.transform(matrix).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(*(keep or ["account_id"]), "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def forest_of(model: PipelineModel):
    return model.stages[-1]


def save(model: PipelineModel, root: str) -> str:
    """Saves scaling, assembly and model together as the newest version under ``root``; returns its path.

    An earlier version stays in force until the new one is complete.
    """
    spark = SparkSession.active()
    version = max(storage.committed_versions(spark, root), default=0) + 1
    path = storage.version_path(root, version)
    model.write().overwrite().save(path)
    storage.commit_version(spark, root, version)
    return path


def saved_path(spark: SparkSession, root: str) -> str | None:
    """Where the newest complete version under ``root`` lies, if there is one."""
    versions = storage.committed_versions(spark, root)
    return storage.version_path(root, max(versions)) if versions else None


def load(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Loads a saved model, into ``session`` if one is given."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)
