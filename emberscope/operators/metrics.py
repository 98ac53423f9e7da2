"""Holdout metrics from (actual, predicted) or (actual, score) columns.

Every metric is one global aggregate (partial per task) over the scored
rows; ROC work first groups by score, so its windows run over the distinct
scores only, never over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONFUSION = ["tn", "fp", "fn", "tp"]
RATIOS = ["accuracy", "kappa", "auc", "recall", "precision"]


def confusion_matrix(scored: DataFrame, actual: str = "fire", predicted: str = "prediction") -> DataFrame:
    """One row of counts by (actual, predicted): tn (0,0), fp (0,1), fn (1,0), tp (1,1)."""
    a, p = F.col(actual), F.col(predicted)
    return scored.agg(F.count_if((a == 0) & (p == 0)).alias("tn"),
                      F.count_if((a == 0) & (p == 1)).alias("fp"),
                      F.count_if((a == 1) & (p == 0)).alias("fn"),
                      F.count_if((a == 1) & (p == 1)).alias("tp"))


def _ratio(num, den):
    return F.try_divide(num, den)


def binary_metrics(counts: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Accuracy, Cohen's kappa, hard-prediction AUC, recall and precision from confusion counts.

    A zero denominator gives null. Counts are turned into doubles first so
    the products in the chance agreement cannot overflow.
    """
    tn, fp, fn, tp = (F.col(c).cast("double") for c in CONFUSION)
    n = tn + fp + fn + tp
    accuracy = _ratio(tp + tn, n)
    chance = _ratio((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    kappa = _ratio(accuracy - chance, F.lit(1.0) - chance)
    recall = _ratio(tp, tp + fn)
    specificity = _ratio(tn, tn + fp)
    auc = (recall + specificity) / F.lit(2.0)
    precision = _ratio(tp, tp + fp)
    ratios = [accuracy.alias("accuracy"), kappa.alias("kappa"), auc.alias("auc"),
              recall.alias("recall"), precision.alias("precision")]
    return counts.select(*(CONFUSION if keep_counts else []), *ratios)


def risk_report(scored: DataFrame, actual: str = "fire", predicted: str = "prediction") -> DataFrame:
    """Confusion counts and all five ratios in one row."""
    return binary_metrics(confusion_matrix(scored, actual, predicted), keep_counts=True)


def errors_by_category(scored: DataFrame, profile: DataFrame, keys: list[str], categories: list[str],
                       actual: str = "fire", predicted: str = "prediction") -> DataFrame:
    """Confusion counts, recall and false alarm rate per value of each category that ``profile`` gives the keys.

    A missing value is a level of its own. Rows are counted per key before they meet its categories, so
    ``profile`` must have one row per key.
    """
    a, p = F.col(actual), F.col(predicted)
    per_key = scored.groupBy(*keys).agg(*[F.count_if((a == fire) & (p == said)).alias(name)
                                          for name, fire, said in zip(CONFUSION, (0, 0, 1, 1), (0, 1, 0, 1))])
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("level")) for c in categories]))
    counts = (per_key.join(profile, keys).select(*CONFUSION, levels)
                     .groupBy("category", "level").agg(*[F.sum(c).alias(c) for c in CONFUSION]))
    tn, fp, fn, tp = map(F.col, CONFUSION)
    share = lambda part, whole: _ratio(part.cast("double"), whole)
    return counts.select("category", "level", (tn + fp + fn + tp).alias("cells"), (fn + tp).alias("fires"), *CONFUSION,
                         share(tp, tp + fn).alias("recall"), share(fp, fp + tn).alias("false_alarm_rate"))


def _score_counts(scored: DataFrame, actual: str, score: str) -> DataFrame:
    return (scored.groupBy(F.col(score).alias("threshold"))
                  .agg(F.count_if(F.col(actual) == 1).alias("pos"),
                       F.count_if(F.col(actual) == 0).alias("neg")))


def roc_points(scored: DataFrame, actual: str = "fire", score: str = "score") -> DataFrame:
    """One ROC point per distinct score t (plus one above the maximum): shares with score >= t.

    The window runs over the distinct scores, which the group-by has already
    reduced to a handful of rows.
    """
    counts = _score_counts(scored, actual, score)
    top = (counts.agg((F.max("threshold") + 1).alias("threshold"))
                 .filter(F.col("threshold").isNotNull())
                 .select("threshold", F.lit(0).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("neg")))
    points = counts.unionByName(top)
    desc = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    return points.select(
        F.col("threshold").cast("int").alias("threshold"),
        _ratio(F.sum("neg").over(desc).cast("double"), F.sum("neg").over(total)).alias("fpr"),
        _ratio(F.sum("pos").over(desc).cast("double"), F.sum("pos").over(total)).alias("tpr"))


def roc_auc(scored: DataFrame, actual: str = "fire", score: str = "score") -> DataFrame:
    """Area under the ROC curve with ties counted half (the Mann-Whitney statistic).

    For each score, its positives beat every negative with a lower score and
    tie with the negatives at the same score.
    """
    counts = _score_counts(scored, actual, score)
    below = Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    wins = F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))
    return ranked.agg(_ratio(F.sum(wins), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


def auc_by_group(scored: DataFrame, group: str, actual: str = "fire", score: str = "score",
                 ranges: int | None = None) -> DataFrame:
    """``(group, auc)`` for scores with any number of values: the chance that a positive outscores a negative.

    Ties count half; the area is null when a group lacks positives or negatives. Scores are dealt into ranges,
    so that no task orders all scores of a group; what lies in lower ranges is added from one count per range.
    """
    ranges = ranges or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (scored.groupBy(group, F.col(score).alias("score"))
                    .agg(F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg"))
                    .checkpoint(eager=True))
    bounds = sorted(set(counts.approxQuantile("score", [i / ranges for i in range(1, ranges)], 0.001))) if ranges > 1 else []
    which = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("score"))) if bounds else F.lit(0)
    counts = counts.withColumn("range", which)
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = counts.groupBy(group, "range").agg(F.sum("neg").alias("n")).select(
        group, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lower"))
    below = Window.partitionBy(group, "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("beaten", F.coalesce(F.sum("neg").over(below), F.lit(0))).join(lower, [group, "range"])
    wins = F.col("pos").cast("double") * (F.col("lower") + F.col("beaten") + F.col("neg") / F.lit(2.0))
    return ranked.groupBy(group).agg(_ratio(F.sum(wins), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


# ---------------------------------------------------------------------------
# Reference SQL fragments (DuckDB) for metrics over a ``scored`` relation.

METRICS_FROM_COUNTS_SQL = """
SELECT (tp + tn) / nullif(n, 0) AS accuracy,
       ((tp + tn) / nullif(n, 0) - pe) / nullif(1 - pe, 0) AS kappa,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc,
       tp / nullif(tp + fn, 0) AS recall,
       tp / nullif(tp + fp, 0) AS precision
FROM (SELECT *, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / nullif(n * n, 0) AS pe
      FROM (SELECT CAST(tn AS DOUBLE) AS tn, CAST(fp AS DOUBLE) AS fp, CAST(fn AS DOUBLE) AS fn,
                   CAST(tp AS DOUBLE) AS tp, CAST(tn + fp + fn + tp AS DOUBLE) AS n FROM counts))"""
