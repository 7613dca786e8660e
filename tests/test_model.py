"""Chronological split, scaler statistics, class weights and the fit."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuerscope import FEATURES
from issuerscope.operators import model
from issuerscope.operators import features as feat
from issuerscope.plans import stages
from issuerscope.sources.tables import RawTables

from .conftest import SF


def feature_rows(spark, values, labels, dates=None, tickers=None):
    n = len(labels)
    dates = dates or [dt.date(2024, 1, 1 + i) for i in range(n)]
    tickers = tickers or ["A"] * n
    rows = [(dates[i], tickers[i], *[float(v) for v in values[i]], int(labels[i])) for i in range(n)]
    schema = "date date, ticker string, " + ", ".join(f"{f} double" for f in FEATURES) + ", distress int"
    return spark.createDataFrame(rows, schema).withColumn("news_sent_count", F.col("news_sent_count").cast("long"))


def test_split_seven_rows_and_boundary_date_by_ticker(spark):
    d = dt.date(2024, 1, 1)
    dates = [d, d, d + dt.timedelta(1), d + dt.timedelta(1), d + dt.timedelta(1), d + dt.timedelta(2),
             d + dt.timedelta(2)]
    tickers = ["B", "A", "C", "A", "B", "A", "B"]
    rows = feature_rows(spark, [[0] * 10] * 7, [0] * 7, dates, tickers)
    out = {(r.date, r.ticker): r.split for r in model.assign_split(rows).collect()}
    train = sorted(k for k, v in out.items() if v == "train")
    assert len(train) == 5
    assert train == sorted([(d, "A"), (d, "B"), (d + dt.timedelta(1), "A"), (d + dt.timedelta(1), "B"),
                            (d + dt.timedelta(1), "C")])


def test_scaler_population_std_and_constant_feature(spark):
    values = [[1] + [5] * 9, [3] + [5] * 9]
    stats = {r.feature: (r.position, r.mean, r.scale) for r in model.scaler_stats(feature_rows(spark, values, [0, 1]))
             .collect()}
    assert stats["ret_7d"] == (1, 2.0, 1.0)
    assert stats["ret_30d"] == (2, 5.0, 1.0)


def test_balanced_class_weights(spark):
    w = {r.distress: r.weight for r in model.class_weights(feature_rows(spark, [[0] * 10] * 4, [0, 0, 0, 1]))
         .collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == 2.0


def test_empty_or_one_class_training_set_is_rejected(spark):
    with pytest.raises(model.TrainingSetError):
        model.fit_model(feature_rows(spark, [[0] * 10] * 3, [0, 0, 0]))
    with pytest.raises(model.TrainingSetError):
        model.fit_model(feature_rows(spark, [[0] * 10] * 3, [0, 0, 0]).where(F.lit(False)))


def newton_fit(z, y, w, iters=100):
    """Minimise sum w * logloss + 0.5 * |beta|^2 (intercept unpenalised)."""
    x = np.hstack([np.ones((len(y), 1)), z])
    theta = np.zeros(x.shape[1])
    pen = np.eye(x.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ theta))
        grad = x.T @ (w * (p - y)) + pen @ theta
        hess = (x * (w * p * (1 - p))[:, None]).T @ x + pen
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-14:
            break
    return theta


def test_fit_matches_newton_solution_of_the_same_objective(spark):
    raw = RawTables(spark, SF)
    rows = feat.complete_cases(stages.labeled(raw))
    split = model.assign_split(rows).checkpoint()
    train = split.where(F.col("split") == "train")
    fitted = model.fit_model(train).orderBy("position").toPandas()
    data = train.toPandas()
    assert len(data) > 100 and data.distress.nunique() == 2
    x = data[FEATURES].astype(float).to_numpy()
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1.0
    assert np.allclose(fitted["mean"], mean, rtol=1e-9, atol=1e-12)
    assert np.allclose(fitted["scale"], scale, rtol=1e-9, atol=1e-12)
    y = data.distress.to_numpy().astype(float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    theta = newton_fit((x - mean) / scale, y, w)
    assert np.allclose(fitted["coef_std"], theta[1:], atol=1e-5)
    assert fitted["intercept"].iloc[0] == pytest.approx(theta[0], abs=1e-5)
    # Law: equal columns get equal coefficients.
    coef = dict(zip(fitted.feature, fitted.coef_std))
    assert coef["ret_30d"] == pytest.approx(coef["mom_30d"], abs=1e-6)
    assert np.allclose(fitted["coef"], fitted["coef_std"] / (fitted["scale"] + 1e-12))


def test_coefficient_ranking_by_magnitude(spark):
    m = spark.createDataFrame([("a", 1, 0.0, 1.0, 0.0, -2.0, 0.0), ("b", 2, 0.0, 1.0, 0.0, 2.0, 0.0),
                               ("c", 3, 0.0, 1.0, 0.0, 0.5, 0.0)],
                              "feature string, position int, mean double, scale double, coef_std double, "
                              "coef double, intercept double")
    out = [(r.rank, r.feature) for r in model.coefficient_ranking(m).orderBy("rank").collect()]
    assert out == [(1, "a"), (2, "b"), (3, "c")]
