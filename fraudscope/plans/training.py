"""Training and evaluation jobs for the fraud model.

``train_job`` builds the feature matrix over the whole labelled table, keeps
the rows with an email and a label, draws the exact seeded 80/20 split, learns
scaling and the forest on the training rows only, reports holdout accuracy
and saves scaling and forest together.
"""

from __future__ import annotations

import logging
import math
from contextlib import ExitStack
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import ratio_or_zero
from fraudscope.model import forest, prepare
from fraudscope.operators import features as feats
from fraudscope.operators import identifiers, verdicts
from fraudscope.schema import EMAIL, FEATURES, LABEL

log = logging.getLogger(__name__)

LEARNING_CURVE_FRACTIONS = [0.1, 0.325, 0.55, 0.775, 1.0]
#: Models fitted side by side; each fit is a chain of short jobs that alone leaves machines idle.
PARALLEL_FITS = 4


def _side_by_side(spark: SparkSession, work, items: list) -> list:
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items, chunksize=1)


def split_matrix(records: DataFrame) -> DataFrame:
    """The labelled feature-matrix rows with their ``subset``."""
    return prepare.train_test_split(feats.feature_matrix(records))


def left_out_count(records: DataFrame) -> int:
    """Records the training job cannot use: no email or no label."""
    email = F.col(f"customer.{EMAIL}")
    return records.where(email.isNull() | F.col(LABEL).isNull()).count()


def train_job(records: DataFrame, model_path: str, **forest_args) -> DataFrame:
    """Trains, evaluates on the holdout and saves the model as a new version under ``model_path``.

    Returns one row: n_train, n_test, test_accuracy, majority_accuracy, model_path.
    Raises ``ValueError`` when the training rows hold a single class.
    """
    spark = records.sparkSession
    log.info("%d records without email or label are left out of training", left_out_count(records))
    split = split_matrix(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where(F.col("subset") == "train")
        test = split.where(F.col("subset") == "test")
        model = forest.fit(train, **forest_args)
        model_path = forest.save(model, model_path)
        scored = forest.predict(model, test, keep=["account_id", LABEL])
        metrics = scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("test_accuracy"),
            F.greatest(F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0)).alias("_major"),
        )
        n_train = train.count()
        return _materialize(spark, metrics, n_train, model_path)
    finally:
        split.unpersist()


def _materialize(spark: SparkSession, metrics: DataFrame, n_train: int, model_path: str) -> DataFrame:
    row = metrics.first()
    return spark.createDataFrame(
        [(n_train, row["n_test"], row["test_accuracy"], row["_major"] / row["n_test"], model_path)],
        "n_train bigint, n_test bigint, test_accuracy double, majority_accuracy double, "
        "model_path string",
    )


def _holdout_pairs(split: DataFrame, model) -> DataFrame:
    """(label, predicted) of the holdout accounts under ``model``."""
    test = split.where(F.col("subset") == "test")
    return forest.predict(model, test, keep=["account_id", LABEL]).select(
        F.col(LABEL).cast("int").alias("label"), F.col("prediction").alias("predicted")
    )


def holdout_evaluation(records: DataFrame, model) -> DataFrame:
    """Confusion cells, accuracy and per-class precision, recall and F1 on the holdout."""
    return evaluation_of_matrix(feats.feature_matrix(records), model)


def evaluation_of_matrix(matrix: DataFrame, model) -> DataFrame:
    """``holdout_evaluation`` from the records' feature matrix."""
    return verdicts.metric_rows(_holdout_pairs(prepare.train_test_split(matrix), model))


def forest_summary(records: DataFrame, model) -> DataFrame:
    """n_trees, n_features, n_train and accuracy on the training accounts."""
    split = split_matrix(records)
    train = split.where(F.col("subset") == "train")
    scored = forest.predict(model, train, keep=["account_id", LABEL])
    rf = forest.forest_of(model)
    return scored.agg(
        F.lit(rf.getNumTrees).cast("int").alias("n_trees"),
        F.lit(rf.numFeatures).cast("int").alias("n_features"),
        F.count(F.lit(1)).alias("n_train"),
        F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("training_accuracy"),
    )


def feature_importances(spark: SparkSession, model, names: list[str] = FEATURES) -> DataFrame:
    """Importance of each feature (sums to 1), ranked from least to most important."""
    values = forest.forest_of(model).featureImportances.toArray().tolist()
    ranked = sorted(zip(names, values), key=lambda nv: (nv[1], nv[0]))
    return spark.createDataFrame(
        [(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)],
        "feature string, importance double, rank int",
    )


def learning_curve(
    records: DataFrame,
    fractions: list[float] = LEARNING_CURVE_FRACTIONS,
    n_folds: int = 3,
    n_trees: int = forest.N_TREES,
    max_depth: int = forest.MAX_DEPTH,
    max_bins: int = forest.MAX_BINS,
) -> DataFrame:
    """Mean training and validation accuracy over stratified folds at growing sizes.

    Each fold trains on the first ``train_size`` of its training accounts (by
    account_id); sizes are fractions of the first fold's training count.
    Accuracies read only the predicted class, so a one-class prefix still works.
    """
    spark = records.sparkSession
    scaled = prepare.labelled(prepare.standardize(feats.feature_matrix(records)))
    folded = prepare.stratified_folds(scaled, n_folds).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = sum(sizes.values()) - sizes.get(0, 0)
    plan = [(f, frac, math.floor(frac * m)) for f in range(n_folds) for frac in fractions]
    trainings = [
        prepare.exact_rank(folded.where(F.col("fold") != f).drop("fold", "_rank"), ["account_id"]).persist(StorageLevel.MEMORY_AND_DISK)
        for f in range(n_folds)
    ]

    def accuracies(step: tuple[int, float, int]) -> tuple[float, int, float, float]:
        f, frac, size = step
        subset = trainings[f].where(F.col("_rank") < size)
        data = forest.fit_input(subset).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = _plain_forest(n_trees, max_depth, max_bins).fit(data)
        finally:
            data.unpersist()
        return frac, size, _accuracy(model, subset), _accuracy(model, folded.where(F.col("fold") == f))

    try:
        results = _side_by_side(spark, accuracies, plan)
    finally:
        for rows in (folded, *trainings):
            rows.unpersist()
    rows = spark.createDataFrame(
        results, "fraction double, train_size bigint, train_acc double, valid_acc double"
    )
    return rows.groupBy("fraction", "train_size").agg(
        F.avg("train_acc").alias("mean_train_accuracy"),
        F.avg("valid_acc").alias("mean_validation_accuracy"),
    )


def _plain_forest(n_trees: int, max_depth: int, max_bins: int) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest.classifier(n_trees, max_depth, max_bins)])


def _accuracy(model, rows: DataFrame) -> float:
    out = model.transform(rows.withColumn("label", F.col(LABEL).cast("double")))
    return out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def candidates() -> dict[tuple[str, str], object]:
    """The models that ``select_model`` compares, by type and settings."""
    width = len(FEATURES)
    return {
        ("random_forest", f"trees={forest.N_TREES} depth={forest.MAX_DEPTH}"): forest.classifier(),
        ("random_forest", f"trees={forest.N_TREES} depth=5"): forest.classifier(max_depth=5),
        ("gradient_boosted_trees", "rounds=10 depth=3"): GBTClassifier(maxIter=10, maxDepth=3, seed=forest.SEED),
        ("gradient_boosted_trees", "rounds=20 depth=2"): GBTClassifier(maxIter=20, maxDepth=2, seed=forest.SEED),
        ("logistic_regression", "l2=0.01"): LogisticRegression(regParam=0.01),
        ("logistic_regression", "l2=0.1"): LogisticRegression(regParam=0.1),
        ("neural_network", "hidden=8"): MultilayerPerceptronClassifier(layers=[width, 8, 2], seed=forest.SEED),
        ("neural_network", "hidden=16"): MultilayerPerceptronClassifier(layers=[width, 16, 2], seed=forest.SEED),
    }


def _training_folds(split: DataFrame, n_folds: int) -> DataFrame:
    """The training accounts of the split with their fold; the test accounts play no part."""
    return prepare.stratified_folds(split.where(F.col("subset") == "train"), n_folds)


def select_model(records: DataFrame, model_root: str, n_folds: int = 3) -> DataFrame:
    """Compares the candidates by cross-validation, then fits, tests and saves the most accurate.

    Returns one row per candidate: model_type, settings, mean_accuracy, mean_recall, chosen.
    At a tie the candidate listed first is chosen.  All candidates share each fold's training
    accounts, which are sorted and scaled once.
    """
    spark = records.sparkSession
    models = candidates()
    split = split_matrix(records).persist(StorageLevel.MEMORY_AND_DISK)
    folded = _training_folds(split, n_folds).persist(StorageLevel.MEMORY_AND_DISK)
    correct = (F.col("prediction") == F.col(LABEL)).cast("double")

    try:
        with ExitStack() as kept:
            fits = [kept.enter_context(forest.prepared(folded.where(F.col("fold") != fold))) for fold in range(n_folds)]

            def scores(step: tuple[tuple[str, str], int]) -> tuple[float, float]:
                candidate, fold = step
                model = fits[fold](models[candidate].copy())
                scored = forest.predict(model, folded.where(F.col("fold") == fold), keep=[LABEL])
                return tuple(scored.agg(F.avg(correct), F.coalesce(F.avg(F.when(F.col(LABEL) == 1, correct)), F.lit(0.0))).first())

            found = _side_by_side(spark, scores, [(c, fold) for c in models for fold in range(n_folds)])
        means = {
            c: tuple(sum(column) / n_folds for column in zip(*found[i * n_folds : (i + 1) * n_folds])) for i, c in enumerate(models)
        }
        best = max(models, key=lambda c: means[c][0])
        model = forest.fit(folded, models[best])
        accuracy = verdicts.accuracy(_holdout_pairs(split, model)).first()["accuracy"]
    finally:
        folded.unpersist()
        split.unpersist()
    log.info("chose %s (%s): accuracy %.3f on the test accounts, saved in %s", *best, accuracy, forest.save(model, model_root))
    return spark.createDataFrame(
        [(*c, *means[c], c == best) for c in models],
        "model_type string, settings string, mean_accuracy double, mean_recall double, chosen boolean",
    )


def fraud_threshold_report(records: DataFrame, n_folds: int = 3) -> DataFrame:
    """Confusion counts, precision and recall at probability thresholds of 5 to 95 percent.

    Each training account is judged by a forest that was fitted on the other folds.
    """
    split = split_matrix(records).persist(StorageLevel.MEMORY_AND_DISK)
    folded = _training_folds(split, n_folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = _side_by_side(
            records.sparkSession, lambda fold: forest.fit(folded.where(F.col("fold") != fold)), list(range(n_folds))
        )
        scored = None
        for fold, model in enumerate(models):
            part = forest.predict(model, folded.where(F.col("fold") == fold), keep=[LABEL])
            scored = part if scored is None else scored.unionByName(part)
        thresholds = range(5, 100, 5)
        flagged = {t: F.col("probability") > t / 100 for t in thresholds}
        cells = {"tp": (1, True), "fn": (1, False), "fp": (0, True), "tn": (0, False)}
        counts = scored.agg(
            *[F.count_if((F.col(LABEL) == y) & (flagged[t] == hit)).alias(f"{name}{t}") for t in thresholds for name, (y, hit) in cells.items()]
        ).first()
    finally:
        folded.unpersist()
        split.unpersist()
    rows = records.sparkSession.createDataFrame(
        [(t, *(counts[f"{name}{t}"] for name in cells)) for t in thresholds], "threshold_percent int, tp bigint, fn bigint, fp bigint, tn bigint"
    )
    return rows.withColumns(
        {"precision": ratio_or_zero("tp", F.col("tp") + F.col("fp")), "recall": ratio_or_zero("tp", F.col("tp") + F.col("fn"))}
    )


def linked_account_folds(records: DataFrame, n_folds: int = 3) -> DataFrame:
    """account_id, component_id and fold of every account with an email and a label.

    Accounts that share an identifier, directly or through others, are in one fold.  Records
    without email or label link others but get no fold themselves.
    """
    usable = records.where(F.col(f"customer.{EMAIL}").isNotNull() & F.col(LABEL).isNotNull()).select("account_id")
    clusters = identifiers.account_link_components(records).select("account_id", "component_id")
    return prepare.linked_folds(usable.join(clusters, "account_id"), n_folds)


def linked_account_validation(records: DataFrame, n_folds: int = 3, **forest_args) -> DataFrame:
    """Cross-validation with linked accounts kept together (``linked``) and at random (``random``).

    Returns one row per split and fold: n_train, tp, fn, fp, tn and accuracy.  If ``random`` is
    more accurate, accounts that share an identifier with one in training flatter the model by
    the difference, which is logged with both means.
    """
    spark = records.sparkSession
    matrix = prepare.labelled(feats.feature_matrix(records)).persist(StorageLevel.MEMORY_AND_DISK)
    linked = linked_account_folds(records, n_folds).select("account_id", "fold")
    folds = {"linked": matrix.join(linked, "account_id"), "random": prepare.random_folds(matrix, n_folds)}
    folds = {split: rows.persist(StorageLevel.MEMORY_AND_DISK) for split, rows in folds.items()}
    hit, fraud = F.col("prediction") == 1, F.col(LABEL) == 1

    def validate(step: tuple[str, int]) -> tuple:
        split, fold = step
        train = folds[split].where(F.col("fold") != fold)
        model = forest.fit(train, **forest_args)
        scored = forest.predict(model, folds[split].where(F.col("fold") == fold), keep=[LABEL])
        cells = scored.agg(*(F.count_if(cell) for cell in (fraud & hit, fraud & ~hit, ~fraud & hit, ~fraud & ~hit))).first()
        return (split, fold, train.count(), *cells, (cells[0] + cells[3]) / sum(cells) if sum(cells) else None)

    try:
        found = _side_by_side(spark, validate, [(split, fold) for split in folds for fold in range(n_folds)])
    finally:
        for rows in (matrix, *folds.values()):
            rows.unpersist()
    means = {name: sum(row[-1] or 0 for row in found if row[0] == name) / n_folds for name in folds}
    log.info("mean accuracy %.3f with linked accounts together, %.3f at random: %+.3f", *means.values(), means["random"] - means["linked"])
    return spark.createDataFrame(found, "split string, fold int, n_train bigint, tp bigint, fn bigint, fp bigint, tn bigint, accuracy double")
