"""Holdout metrics against brute-force computations on generated scores."""

import numpy as np
import pytest

from issuerscope.operators import evaluation


def scores(spark, y, s):
    return spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y_true int, score double")


def brute_auc(y, s):
    pos = [b for a, b in zip(y, s) if a == 1]
    neg = [b for a, b in zip(y, s) if a == 0]
    if not pos or not neg:
        return None
    total = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def n_train(spark, n):
    return spark.createDataFrame([(n,)], "n_train long")


def test_small_example(spark):
    df = scores(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    assert evaluation.exact_auc(df).first().auc == 0.875
    m = evaluation.threshold_metrics(df, evaluation.exact_auc(df), n_train(spark, 10)).first()
    assert m.precision == pytest.approx(2 / 3) and m.recall == 1.0 and m.f1 == pytest.approx(0.8)
    assert m.accuracy == 0.75 and (m.n_train, m.n_test) == (10, 4)


def test_one_class_gives_null_auc_and_zero_ratios(spark):
    df = scores(spark, [0, 0, 0], [0.1, 0.2, 0.3])
    assert evaluation.exact_auc(df).first().auc is None
    assert evaluation.binned_auc(df).first().auc is None
    m = evaluation.threshold_metrics(df, evaluation.exact_auc(df), n_train(spark, 1)).first()
    assert (m.precision, m.recall, m.f1, m.accuracy) == (0.0, 0.0, 0.0, 1.0)
    c = evaluation.confusion(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (0, 0, 0, 3)


def test_exact_binned_and_roc_against_brute_force(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 1500)
    s = np.round(np.clip(rng.normal(0.4 + 0.2 * y, 0.2), 0, 1), 3)  # rounded, so ties occur
    df = scores(spark, y, s)
    expected = brute_auc(y, s)
    assert evaluation.exact_auc(df, partitions=7).first().auc == pytest.approx(expected, abs=1e-12)
    assert abs(evaluation.binned_auc(df).first().auc - expected) <= 0.005
    roc = evaluation.roc_curve(df, partitions=5).toPandas().sort_values("threshold")
    assert len(roc) == len(np.unique(s))
    P, N = (y == 1).sum(), (y == 0).sum()
    for t, tpr, fpr in roc.sample(25, random_state=1).itertuples(index=False):
        assert tpr == pytest.approx(((s >= t) & (y == 1)).sum() / P)
        assert fpr == pytest.approx(((s >= t) & (y == 0)).sum() / N)
    assert roc.tpr.is_monotonic_decreasing and roc.fpr.is_monotonic_decreasing


def test_calibration_bands(spark):
    df = scores(spark, [1, 0, 1, 0], [1.0, 0.95, 0.05, 0.0])
    out = {r.band: (r.rows, r.positive_rate) for r in evaluation.calibration(df).collect()}
    assert out == {9: (2, 0.5), 0: (2, 0.5)}
