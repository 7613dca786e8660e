"""Chronological split, standardisation, class weights and the model fit.

The model is a class-balanced, L2-regularised logistic regression on the
standardised features.  It minimises

    sum_i w_i * logloss(y_i, b + z_i . beta) + 0.5 * |beta|^2      (C = 1)

MLlib minimises ``sum_i w_i * loss_i / sum_i w_i + 0.5 * reg * |beta|^2``, so
``reg = 1 / sum_i w_i``; balanced weights make ``sum_i w_i = n_train``.  The
fit runs as distributed L-BFGS; only the per-feature statistics (ten rows),
the two class weights and the fitted coefficients pass through the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import FEATURES
from ..schemas import MODEL
from .common import broadcast_if_small

COEF_EPS = 1e-12  # added to the scale when coefficients go back to the raw scale


class TrainingSetError(ValueError):
    """The training rows are absent or hold a single class."""


def with_positions(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``position``, from 1 in ``(date, ticker)`` order, and ``total``, the number of rows (of each group ``by``).

    Only a per-date histogram (one row per date) is ordered globally; it gives
    each date the number of rows before it, broadcast back to the rows.  A
    row's global position is that offset plus its rank by ticker within its
    date (a window partitioned by date, at most one row per issuer each).
    """
    by = by or []
    per_date = rows.groupBy(*by, "date").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*by or [F.lit(0)])
    before = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select(*by, "date", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                              F.sum("_n").over(whole).alias("total"))
    side, _ = broadcast_if_small(offsets)
    position = F.col("_before") + F.row_number().over(Window.partitionBy(*by, "date").orderBy("ticker"))
    return rows.join(side, [*by, "date"]).withColumn("position", position).drop("_before")


def assign_split(rows: DataFrame, train_share: float = 0.8, by: list[str] | None = None) -> DataFrame:
    """Add ``split``: the first ``floor(train_share * n)`` rows in
    ``(date, ticker)`` order are ``train``, the rest ``test``."""
    trains = F.col("position") <= F.floor(F.lit(float(train_share)) * F.col("total"))
    return (with_positions(rows, by).withColumn("split", F.when(trains, F.lit("train")).otherwise(F.lit("test")))
            .drop("position", "total"))


def scaler_stats(train: DataFrame) -> DataFrame:
    """Per feature (fixed order, position 1..10): training mean and population
    std; a std of 0 becomes 1.  One aggregation pass over the rows."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs)
    stacked = F.stack(F.lit(len(FEATURES)), *[x for i, f in enumerate(FEATURES)
                                             for x in (F.lit(f), F.lit(i + 1), F.col(f"m_{f}"), F.col(f"s_{f}"))])
    long = row.select(stacked.alias("feature", "position", "mean", "std"))
    return long.select("feature", F.col("position").cast("int"), "mean",
                       F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights per label present: ``n_train / (2 * rows)``."""
    counts = train.groupBy("distress").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select("distress", "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def standardized(rows: DataFrame, stats: list[tuple[str, float, float]], impute: bool = False) -> list:
    """Columns ``z_f = (x_f - mean_f) / scale_f`` (NULL as 0 first when ``impute``)."""
    out = []
    for f, mean, scale in stats:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if impute else F.col(f).cast("double")
        out.append(((x - F.lit(mean)) / F.lit(scale)).alias(f"z_{f}"))
    return out


def fit_model(train: DataFrame, max_iter: int = 1000, tol: float = 1e-10) -> DataFrame:
    """Fit the model on the ``train`` rows and return the model table
    ``(feature, position, mean, scale, coef_std, coef, intercept)``.

    Raises ``TrainingSetError`` when the rows are absent or of one class.
    """
    spark: SparkSession = train.sparkSession
    weights = {int(r["distress"]): (float(r["weight"]), int(r["rows"])) for r in class_weights(train).collect()}
    n_train = sum(n for _, n in weights.values())
    if n_train == 0:
        raise TrainingSetError("no training rows: no complete cases before the split")
    if set(weights) != {0, 1}:
        raise TrainingSetError(f"training rows hold one class only: {sorted(weights)}")
    stats_rows = scaler_stats(train).orderBy("position").collect()
    stats = [(r["feature"], float(r["mean"]), float(r["scale"])) for r in stats_rows]
    w = F.when(F.col("distress") == 1, F.lit(weights[1][0])).otherwise(F.lit(weights[0][0]))
    data = train.select(*standardized(train, stats), w.alias("w"), F.col("distress").cast("double").alias("y"))
    assembled = VectorAssembler(inputCols=[f"z_{f}" for f, _, _ in stats], outputCol="z").transform(data)
    lr = LogisticRegression(featuresCol="z", labelCol="y", weightCol="w", regParam=1.0 / n_train,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol)
    fitted = lr.fit(assembled)
    beta = fitted.coefficients.toArray().tolist()
    b = float(fitted.intercept)
    rows = [(f, i + 1, mean, scale, float(beta[i]), float(beta[i]) / (scale + COEF_EPS), b)
            for i, (f, mean, scale) in enumerate(stats)]
    return spark.createDataFrame(rows, MODEL)


def coefficient_ranking(model: DataFrame) -> DataFrame:
    """Raw-scale coefficients ranked by magnitude (ties by feature name)."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.abs("coef").desc(), F.col("feature").asc())
    return model.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "coef")
