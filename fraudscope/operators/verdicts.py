"""Verdict history: the current verdict per email, flips between runs, and how
current verdicts fare against labels that became known later.

The current verdict of an email is the row with the latest ``scored_at``; at a
tie 'Fraudulent' wins, then the largest model name.  That order is a total
order on rows, so the winner is a plain ``max`` of a struct: the merge is
associative, commutative and idempotent, which is what lets it run as a
partial aggregation, in any batch grouping, and be repeated safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import ratio_or_zero
from fraudscope.schema import EMAIL, LABEL, VERDICT_FRAUD, VERDICT_OK

VERDICT_COLUMNS = [EMAIL, "verdict", "model_name", "scored_at"]


def _rank_key() -> F.Column:
    return F.struct(
        F.col("scored_at").alias("scored_at"),
        (F.col("verdict") == VERDICT_FRAUD).alias("is_fraud"),
        F.col("model_name").alias("model_name"),
        F.col("verdict").alias("verdict"),
    )


def current_verdicts(verdicts: DataFrame) -> DataFrame:
    """One row per exact email: the winning verdict, its model and time."""
    best = verdicts.groupBy(EMAIL).agg(F.max(_rank_key()).alias("_best"))
    return best.select(
        EMAIL,
        F.col("_best.verdict").alias("verdict"),
        F.col("_best.model_name").alias("model_name"),
        F.col("_best.scored_at").alias("scored_at"),
    )


def standing_verdicts(verdicts: DataFrame) -> DataFrame:
    """One verdict per (email, scored_at): fraudulent if any row there says so."""
    return verdicts.groupBy(EMAIL, "scored_at").agg(
        F.max(F.col("verdict") == VERDICT_FRAUD).alias("_fraud")
    ).select(
        EMAIL,
        "scored_at",
        F.when(F.col("_fraud"), F.lit(VERDICT_FRAUD)).otherwise(F.lit(VERDICT_OK)).alias("verdict"),
    )


def verdict_changes(verdicts: DataFrame) -> DataFrame:
    """Every point where an email's standing verdict differs from the run before.

    The window is per email and holds one row per scoring run, so its size is
    bounded by the number of runs, not by the data volume.
    """
    w = Window.partitionBy(EMAIL).orderBy("scored_at")
    return (
        standing_verdicts(verdicts)
        .withColumn("previous_verdict", F.lag("verdict").over(w))
        .where(F.col("previous_verdict").isNotNull() & (F.col("previous_verdict") != F.col("verdict")))
        .select(EMAIL, "scored_at", "previous_verdict", "verdict")
    )


def verdict_summary(current: DataFrame) -> DataFrame:
    """Emails per current verdict."""
    return current.groupBy("verdict").agg(F.count(F.lit(1)).alias("n_emails"))


def labelled_against_verdicts(records: DataFrame, current: DataFrame) -> DataFrame:
    """(label, predicted) for every labelled account whose exact email has a verdict."""
    email = F.col(f"customer.{EMAIL}")
    accounts = records.where(email.isNotNull() & F.col(LABEL).isNotNull()).select(
        email.alias(EMAIL), F.col(LABEL).cast("int").alias("label")
    )
    return accounts.join(current.select(EMAIL, "verdict"), EMAIL).select(
        "label", (F.col("verdict") == VERDICT_FRAUD).cast("int").alias("predicted")
    )


def confusion_counts(pairs: DataFrame) -> DataFrame:
    """All four (label, predicted) cells with their counts, zero cells included."""
    counts = pairs.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    grid = pairs.sparkSession.createDataFrame(
        [(a, b) for a in (0, 1) for b in (0, 1)], "label int, predicted int"
    )
    return grid.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _cells(pairs: DataFrame) -> DataFrame:
    """One row with tn, fp, fn, tp."""
    lab, pred = F.col("label"), F.col("predicted")
    return pairs.agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )


def accuracy(pairs: DataFrame) -> DataFrame:
    """n and the share of pairs whose prediction equals the label (NULL when n is 0)."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
    )


def _class_scores(cells: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each class, taking it as the positive one."""
    out = cells
    for cls, tp, fp, fn in (("1", "tp", "fp", "fn"), ("0", "tn", "fn", "fp")):
        p = ratio_or_zero(tp, F.col(tp) + F.col(fp))
        r = ratio_or_zero(tp, F.col(tp) + F.col(fn))
        out = out.withColumn(f"precision_{cls}", p).withColumn(f"recall_{cls}", r)
        out = out.withColumn(
            f"f1_{cls}",
            ratio_or_zero(
                2 * F.col(f"precision_{cls}") * F.col(f"recall_{cls}"),
                F.col(f"precision_{cls}") + F.col(f"recall_{cls}"),
            ),
        )
        out = out.withColumn(f"support_{cls}", F.col(tp) + F.col(fn))
    return out.withColumn("n", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).withColumn(
        "accuracy", ratio_or_zero(F.col("tn") + F.col("tp"), "n")
    )


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    s = _class_scores(_cells(pairs))

    def avg(metric: str, weighted: bool) -> F.Column:
        if not weighted:
            return (F.col(f"{metric}_0") + F.col(f"{metric}_1")) / 2
        return ratio_or_zero(
            F.col(f"{metric}_0") * F.col("support_0") + F.col(f"{metric}_1") * F.col("support_1"),
            "n",
        )

    none = F.lit(None).cast("double")
    rows = [
        s.select(F.lit("0").alias("row_label"), F.col("precision_0").alias("precision"),
                 F.col("recall_0").alias("recall"), F.col("f1_0").alias("f1"),
                 F.col("support_0").alias("support")),
        s.select(F.lit("1"), "precision_1", "recall_1", "f1_1", "support_1"),
        s.select(F.lit("accuracy"), none, none, "accuracy", "n"),
        s.select(F.lit("macro avg"), avg("precision", False), avg("recall", False),
                 avg("f1", False), "n"),
        s.select(F.lit("weighted avg"), avg("precision", True), avg("recall", True),
                 avg("f1", True), "n"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out.select("row_label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def metric_rows(pairs: DataFrame) -> DataFrame:
    """The holdout metrics as (metric, value) rows: cells, accuracy, per-class scores."""
    s = _class_scores(_cells(pairs))
    names = ["tn", "fp", "fn", "tp", "accuracy", "precision_1", "recall_1", "f1_1",
             "precision_0", "recall_0", "f1_0"]
    return s.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                      for n in names])
        ).alias("m")
    ).select("m.metric", "m.value")



# Reference SQL (DuckDB).
_CURRENT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerEmail
             ORDER BY scored_at DESC, (verdict = 'Fraudulent') DESC, model_name DESC) AS rn
  FROM prior_verdicts),
cur AS (SELECT customerEmail, verdict, model_name, scored_at FROM ranked WHERE rn = 1)
"""

UPSERT_VERDICTS_SQL = _CURRENT_SQL + "SELECT * FROM cur"

VERDICT_SUMMARY_SQL = _CURRENT_SQL + "SELECT verdict, count(*) AS n_emails FROM cur GROUP BY verdict"

VERDICT_CHANGES_SQL = """
WITH standing AS (
  SELECT customerEmail, scored_at,
         CASE WHEN bool_or(verdict = 'Fraudulent') THEN 'Fraudulent' ELSE 'Not fraudulent' END AS verdict
  FROM prior_verdicts GROUP BY customerEmail, scored_at),
lagged AS (
  SELECT *, lag(verdict) OVER (PARTITION BY customerEmail ORDER BY scored_at) AS previous_verdict
  FROM standing)
SELECT customerEmail, scored_at, previous_verdict, verdict FROM lagged
WHERE previous_verdict IS NOT NULL AND previous_verdict <> verdict
"""

_PAIRS_SQL = _CURRENT_SQL + """
, pairs AS (
  SELECT r.fraudulent::INT AS label, (c.verdict = 'Fraudulent')::INT AS predicted
  FROM account_records r JOIN cur c ON r.customer.customerEmail = c.customerEmail
  WHERE r.fraudulent IS NOT NULL)
"""

CONFUSION_MATRIX_SQL = _PAIRS_SQL + """
, grid AS (SELECT a AS label, b AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b))
SELECT g.label, g.predicted, count(p.label) AS n
FROM grid g LEFT JOIN pairs p ON g.label = p.label AND g.predicted = p.predicted
GROUP BY g.label, g.predicted
"""

ACCURACY_SQL = _PAIRS_SQL + """
SELECT count(*) AS n, avg((label = predicted)::DOUBLE) AS accuracy FROM pairs
"""

CLASSIFICATION_REPORT_SQL = _PAIRS_SQL + """
, c AS (SELECT count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
               count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
               count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
               count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp FROM pairs),
s AS (SELECT *, tn + fp + fn + tp AS n,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                tp + fn AS s1, tn + fp AS s0 FROM s)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tn + tp) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""
