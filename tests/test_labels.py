"""Distress labels, complete cases and distress runs."""

import datetime as dt

from issuerscope.operators import features as feat

from .test_panel import day


def frame(spark, prices, ticker="A"):
    return spark.createDataFrame([(day(i), ticker, p) for i, p in enumerate(prices)],
                                 "date date, ticker string, price double")


def labels(df, **kw):
    return [(r.fwd_ret_30d, r.distress) for r in feat.label_distress(df, **kw).orderBy("date").collect()]


def test_label_boundary_is_computed_as_quotient_minus_one(spark):
    assert labels(frame(spark, [100.0, 89.0]), horizon=1) == [(89.0 / 100.0 - 1, 1), (None, 0)]
    (first, _) = labels(frame(spark, [100.0, 90.0]), horizon=1)
    assert first == (-0.09999999999999998, 0)


def test_zero_price_gives_unknown_return(spark):
    assert labels(frame(spark, [0.0, 5.0]), horizon=1)[0] == (None, 0)


def test_known_labels_drop_the_tail(spark):
    out = feat.known_labels(feat.label_distress(frame(spark, [1.0, 2.0, 3.0]), horizon=1))
    assert out.count() == 2


def test_distress_runs_count_rows_not_days(spark):
    rows = [(dt.date(2024, 1, 1), "A", 1, -0.2), (dt.date(2024, 1, 5), "A", 1, -0.3),
            (dt.date(2024, 1, 6), "A", 0, 0.0), (dt.date(2024, 1, 7), "A", 1, -0.15), (dt.date(2024, 1, 1), "B", 0, 0.0)]
    df = spark.createDataFrame(rows, "date date, ticker string, distress int, fwd_ret_30d double")
    out = sorted(tuple(r) for r in feat.distress_episodes(df).collect())
    assert out == [("A", dt.date(2024, 1, 1), dt.date(2024, 1, 5), 2, -0.3),
                   ("A", dt.date(2024, 1, 7), dt.date(2024, 1, 7), 1, -0.15)]
