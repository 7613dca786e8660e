"""Holdout evaluation: scores, exact and binned ROC AUC, ROC curve,
threshold metrics, confusion counts and calibration bands.

Everything is an aggregation.  Where an order over all scores is needed (AUC,
ROC curve) the scores are first reduced to distinct values with their class
counts and then prefix-summed with ``running_totals``, which never puts all
rows in one partition.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import running_totals

DECISION_CUT = 0.5  # predicted distress when score >= this value


def score_counts(scores: DataFrame) -> DataFrame:
    """Distinct scores with their positive and negative counts."""
    return scores.groupBy("score").agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") == 0).alias("neg"))


def exact_auc(scores: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC, ties counted as half; NULL when a class is absent.

    ``AUC = sum_s pos_s * (neg_below_s + neg_s / 2) / (P * N)`` over distinct
    scores ``s``, with ``neg_below_s`` from a distributed prefix sum."""
    cum = running_totals(score_counts(scores), "score", ["neg"], partitions)
    agg = cum.agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_u"),
                  F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n")))
    return agg.select(auc.cast("double").alias("auc"))


def roc_curve(scores: DataFrame, partitions: int | None = None) -> DataFrame:
    """True and false positive rates at every distinct score threshold
    (positives/negatives with score >= threshold over P/N)."""
    cum = running_totals(score_counts(scores), "score", ["pos", "neg"], partitions)
    p, n = F.col("pos_total"), F.col("neg_total")
    return cum.select(
        F.col("score").alias("threshold"),
        F.try_divide(p - F.col("pos_before"), p.cast("double")).alias("tpr"),
        F.try_divide(n - F.col("neg_before"), n.cast("double")).alias("fpr"))


def binned_auc(scores: DataFrame, bins_per_class: int = 2000, accuracy: int = 20_000) -> DataFrame:
    """ROC AUC from score bins, for very large holdouts.

    Bin edges are approximate quantiles of the positive and of the negative
    scores, so no bin holds more than about ``1 / bins_per_class`` of either
    class; pairs inside one bin count as ties, which bounds the error by about
    ``0.5 / bins_per_class``.  Two passes over the scores, no global sort; only
    the edges (at most ``2 * bins_per_class`` numbers) reach the driver.
    NULL when a class is absent.
    """
    qs = [i / bins_per_class for i in range(1, bins_per_class)]
    edges_row = scores.agg(
        F.percentile_approx(F.when(F.col("y_true") == 1, F.col("score")), qs, accuracy).alias("p"),
        F.percentile_approx(F.when(F.col("y_true") == 0, F.col("score")), qs, accuracy).alias("n")).first()
    edges = sorted(set((edges_row["p"] or []) + (edges_row["n"] or [])))
    splits = [float("-inf")] + [e for e in edges if e not in (float("-inf"), float("inf"))] + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(
        scores.select(F.col("score").cast("double").alias("score"), "y_true"))
    exact_points = binned.groupBy("bin").agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") == 0).alias("neg"))
    # Bins are few (bounded by the number of edges), so ordering them is cheap.
    cum = running_totals(exact_points.withColumnRenamed("bin", "score"), "score", ["neg"], 1)
    agg = cum.agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_u"),
                  F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n")))
    return agg.select(auc.cast("double").alias("auc"))


def confusion(scores: DataFrame, cut: float = DECISION_CUT) -> DataFrame:
    """True/false positives and negatives at ``score >= cut``."""
    pred = F.col("score") >= F.lit(cut)
    y = F.col("y_true")
    return scores.agg(F.count_if(pred & (y == 1)).alias("tp"), F.count_if(pred & (y == 0)).alias("fp"),
                      F.count_if(~pred & (y == 1)).alias("fn"), F.count_if(~pred & (y == 0)).alias("tn"))


METRICS_SCHEMA = ("auc double, f1 double, precision double, recall double, accuracy double, "
                  "n_train long, n_test long")


def threshold_metrics(scores: DataFrame, auc: DataFrame, n_train: DataFrame, cut: float = DECISION_CUT) -> DataFrame:
    """AUC, F1, precision, recall and accuracy at ``cut``, with train and test
    sizes; a ratio with a zero denominator is 0.  ``auc`` and ``n_train`` are
    one-row frames; the three one-row results are combined as plain numbers."""
    c = confusion(scores, cut).first()
    tp, fp, fn, tn = c["tp"], c["fp"], c["fn"], c["tn"]

    def ratio(a, b):
        return a / b if b else 0.0

    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = ratio(2 * precision * recall, precision + recall)
    accuracy = ratio(tp + tn, tp + fp + fn + tn)
    row = (auc.first()["auc"], float(f1), float(precision), float(recall), float(accuracy),
           int(n_train.first()["n_train"]), int(tp + fp + fn + tn))
    return scores.sparkSession.createDataFrame([row], METRICS_SCHEMA)


def calibration(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Per score band ``floor(score * bands)`` (a score of 1 in the top band):
    rows, mean score and observed positive rate."""
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    return (scores.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("y_true").cast("double")).alias("positive_rate")))
