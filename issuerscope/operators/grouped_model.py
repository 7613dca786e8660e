"""Many distress models at once: one for each country, or for each period of the past.

All models take their Newton steps together.  A step is one pass over the training
rows that sums loss, gradient and curvature for each model, combined in the tasks; the
driver sees these sums only, 133 numbers for each model, and solves for the next
coefficients.  The minimised function is that of ``model.fit_model``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import FEATURES
from ..schemas import MODEL
from .common import running_totals
from .evaluation import DECISION_CUT
from .model import COEF_EPS

SIZE = len(FEATURES) + 1


@dataclass
class Fit:
    """One model on its way: scaling, class weights and coefficients, the intercept first."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    beta: np.ndarray
    before: np.ndarray
    loss: float = np.inf

    def sums(self, rows: pd.DataFrame) -> np.ndarray:
        """Loss, gradient and curvature over ``rows``, without the penalty."""
        x = np.column_stack([np.ones(len(rows)), (rows[FEATURES].to_numpy(float) - self.mean) / self.scale])
        y = rows["distress"].to_numpy(int)
        weight, z = self.weights[y], x @ self.beta
        p = 0.5 * (1 + np.tanh(z / 2))
        loss = weight @ np.logaddexp(0, np.where(y == 1, -z, z))
        return np.concatenate([[loss], x.T @ (weight * (p - y)), ((x.T * (weight * p * (1 - p))) @ x).ravel()])

    def step(self, sums: np.ndarray, tolerance: float) -> bool:
        """Take the next step, or half of the last one back if it went too far; whether the minimum is reached."""
        penalty = np.r_[0.0, np.ones(SIZE - 1)]
        loss = sums[0] + 0.5 * penalty @ self.beta**2
        if loss > self.loss * (1 + 1e-12):
            self.beta = (self.beta + self.before) / 2
            return np.abs(self.beta - self.before).max() < tolerance
        gradient, curvature = sums[1:SIZE + 1] + penalty * self.beta, sums[SIZE + 1:].reshape(SIZE, SIZE) + np.diag(penalty)
        self.before, self.loss = self.beta, loss
        self.beta = self.beta - np.linalg.solve(curvature, gradient)
        return np.abs(self.beta - self.before).max() < tolerance


def partial_sums(fits: dict) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        for batch in batches:
            for name, rows in batch.groupby("model", sort=False):
                if name in fits:
                    totals[name] = totals.get(name, 0) + fits[name].sums(rows)
        yield pd.DataFrame({"model": list(totals), "sums": list(totals.values())})
    return summed


def fit_groups(train: DataFrame, max_steps: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """The model table with a column ``model``, for each value of ``model`` in ``train`` that has rows of both classes.

    ``train`` has the features, complete, and ``distress``.  It is read once for each step, so store it first.
    """
    kind = train.schema["model"].dataType
    stats = [expr for f in FEATURES for expr in (F.avg(f), F.stddev_pop(f))]
    fits = {}
    for name, rows, positive, *values in train.groupBy("model").agg(F.count(F.lit(1)), F.sum("distress"), *stats).collect():
        if 0 < positive < rows:
            mean, scale = np.array(values, float).reshape(-1, 2).T
            weights = np.array([rows / (2 * (rows - positive)), rows / (2 * positive)])
            fits[name] = Fit(mean, np.where(scale == 0, 1.0, scale), weights, np.zeros(SIZE), np.zeros(SIZE))
    active = dict(fits)
    schema = T.StructType([T.StructField("model", kind), T.StructField("sums", T.ArrayType(T.DoubleType()))])
    for _ in range(max_steps):
        if not active:
            break
        cells = train.select("model", *FEATURES, "distress").mapInPandas(partial_sums(active), schema).select("model", F.posexplode("sums"))
        sums: dict = {name: np.zeros(1 + SIZE + SIZE**2) for name in active}
        for name, place, value in cells.groupBy("model", "pos").agg(F.sum("col")).collect():
            sums[name][place] = value
        active = {name: fit for name, fit in active.items() if not fit.step(sums[name], tolerance)}
    if active:
        raise ArithmeticError(f"no minimum after {max_steps} steps for {sorted(active)}")
    rows = [(name, f, i + 1, float(fit.mean[i]), float(fit.scale[i]), float(fit.beta[i + 1]),
             float(fit.beta[i + 1] / (fit.scale[i] + COEF_EPS)), float(fit.beta[0]))
            for name, fit in fits.items() for i, f in enumerate(FEATURES)]
    return train.sparkSession.createDataFrame(rows, T.StructType([T.StructField("model", kind), *MODEL.fields]))


def score_groups(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``(model, y_true, score)`` of the rows whose ``model`` has been fitted."""
    parameters = models.groupBy("model").agg(
        F.first("intercept").alias("intercept"),
        F.array_sort(F.collect_list(F.struct("position", "coef_std", "mean", "scale"))).alias("parameters"))
    logit = F.col("intercept")
    for i, f in enumerate(FEATURES):
        p = F.col("parameters")[i]
        logit = logit + p["coef_std"] * ((F.col(f).cast("double") - p["mean"]) / p["scale"])
    return rows.join(F.broadcast(parameters), "model").select(  # a row for each model
        "model", F.col("distress").alias("y_true"), (1 / (1 + F.exp(-logit))).alias("score"))


def group_metrics(scores: DataFrame, cut: float = DECISION_CUT) -> DataFrame:
    """``(model, auc, f1, precision, recall, accuracy)``: those of ``evaluation`` for each model.

    Scores of all models are ranked in one distributed order, so a large group is spread over many tasks."""
    y, flagged = F.col("y_true"), F.col("score") >= cut
    counts = scores.groupBy(F.struct("model", "score").alias("key")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"),
        F.count_if(flagged & (y == 1)).alias("tp"), F.count_if(flagged & (y == 0)).alias("fp"))
    ranked = running_totals(counts, "key", ["neg"]).groupBy("key.model").agg(
        *[F.sum(c).alias(c) for c in ("pos", "neg", "tp", "fp")], F.min("neg_before").alias("earlier"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2)).alias("above"))
    pos, neg, tp, fp = map(F.col, ("pos", "neg", "tp", "fp"))
    or_zero = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    auc = F.try_divide(F.col("above") - F.col("earlier") * pos, pos.cast("double") * neg)
    found = ranked.select("model", auc.alias("auc"), or_zero(tp, tp + fp).alias("precision"), or_zero(tp, pos).alias("recall"),
                          or_zero(tp + neg - fp, pos + neg).alias("accuracy"))
    precision, recall = F.col("precision"), F.col("recall")
    return found.select("model", "auc", or_zero(2 * precision * recall, precision + recall).alias("f1"), "precision", "recall", "accuracy")


def with_metrics(counts: DataFrame, models: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the metrics to ``counts``, a row for each model: null where none was fitted."""
    fitted = models.select("model").distinct().withColumn("fitted", F.lit(True))
    joined = counts.join(fitted, "model", "left").join(group_metrics(scores), "model", "left")
    filled = [F.when(F.col("fitted"), F.coalesce(c, F.lit(0.0))).alias(c) for c in ("f1", "precision", "recall", "accuracy")]
    return joined.select(*counts.columns, "auc", *filled)


def for_each_selection(rows: DataFrame, selections: dict[str, list[str]]) -> DataFrame:
    """Every row once for each ``model`` named in ``selections``, with 0 for the features that it doesn't select.

    A constant feature gets no coefficient, so these models are those of the selected features alone."""
    names = F.explode(F.array(*map(F.lit, selections))).alias("model")
    uses = lambda f: F.col("model").isin([name for name, selected in selections.items() if f in selected])
    return rows.select(names, "*").withColumns({f: F.when(uses(f), F.col(f).cast("double")).otherwise(0.0) for f in FEATURES})


def fold_rows(positioned: DataFrame, folds: int) -> DataFrame:
    """Add ``fold``, the one that tests a row, from 1 on; 0 for rows that only train.

    The last ``folds`` blocks of ``total div (folds + 1)`` rows are tested, each by a model of all rows before it."""
    size = F.floor(F.col("total") / (folds + 1))
    past = F.col("position") - (F.col("total") - folds * size)
    return positioned.withColumn("fold", F.when(past > 0, F.ceil(past / size)).otherwise(0).cast("int"))
