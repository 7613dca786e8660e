"""Calendar alignment, technical factors and latest-row reports on small
hand-made panels."""

import datetime as dt
import math

import numpy as np

from issuerscope.operators import panel
from issuerscope.schemas import PRICES

D0 = dt.date(2020, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def prices_frame(spark, rows):
    return spark.createDataFrame([(day(i), t, p) for i, t, p in rows], PRICES)


def collect(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_alignment_fills_forward_and_starts_at_first_price(spark):
    # A = 10, -, 12, -  and  B = -, 20, 21, 22 over four dates.
    rows = [(0, "A", 10.0), (2, "A", 12.0), (0, "B", None), (1, "B", 20.0), (2, "B", 21.0), (3, "B", 22.0)]
    out = collect(panel.align_calendar(prices_frame(spark, rows)), "ticker", "date")
    assert out == [(day(0), "A", 10.0), (day(1), "A", 10.0), (day(2), "A", 12.0), (day(3), "A", 12.0),
                   (day(1), "B", 20.0), (day(2), "B", 21.0), (day(3), "B", 22.0)]


def test_alignment_keeps_zero_price_and_calendar_includes_null_only_dates(spark):
    rows = [(0, "A", 0.0), (1, "B", None), (2, "A", 5.0)]
    out = collect(panel.align_calendar(prices_frame(spark, rows)), "ticker", "date")
    assert out == [(day(0), "A", 0.0), (day(1), "A", 0.0), (day(2), "A", 5.0)]


def test_alignment_equi_join_path_matches_broadcast_path(spark):
    rng = np.random.default_rng(3)
    rows = [(i, t, float(rng.integers(1, 50)) if rng.random() > 0.3 else None)
            for t in "ABC" for i in range(60) if rng.random() > 0.4]
    p = prices_frame(spark, rows)
    assert collect(panel.align_calendar(p), "ticker", "date") == \
        collect(panel.align_calendar(p, max_broadcast_rows=0), "ticker", "date")


def test_warm_up_trim_30_rows_give_none_31_give_one(spark):
    thirty = [(i, "A", 100.0 + i) for i in range(30)]
    assert panel.technical_factors(panel.align_calendar(prices_frame(spark, thirty))).count() == 0
    rows = [(i, "B", 100.0 + i) for i in range(31)]
    out = panel.technical_factors(panel.align_calendar(prices_frame(spark, rows))).collect()
    assert [r.ticker for r in out] == ["B"]
    r = out[0]
    series = [100.0 + i for i in range(31)]
    ret7 = [series[i] / series[i - 7] - 1 for i in range(7, 31)]
    assert len(ret7) == 24
    assert math.isclose(r.vol_30d, float(np.std(ret7, ddof=1)), rel_tol=1e-12)
    assert r.ret_30d == series[30] / series[0] - 1 == r.mom_30d
    assert r.ret_7d == series[30] / series[23] - 1


def test_drawdown_from_rolling_peak(spark):
    rows = [(i, "A", 100.0) for i in range(30)] + [(30, "A", 50.0), (31, "A", 100.0)]
    tech = panel.technical_factors(panel.align_calendar(prices_frame(spark, rows)))
    assert [r.mdd_90d for r in tech.orderBy("date").collect()] == [-0.5, 0.0]


def test_factor_laws_and_later_prices_do_not_change_earlier_rows(spark):
    rng = np.random.default_rng(7)
    rows = [(i, t, float(50 + rng.normal(0, 3))) for t in ["X", "Y"] for i in range(140)]
    tech = panel.technical_factors(panel.align_calendar(prices_frame(spark, rows))).toPandas()
    assert (tech.mdd_90d <= 0).all()
    assert (tech.mom_30d == tech.ret_30d).all()
    shorter = panel.technical_factors(panel.align_calendar(
        prices_frame(spark, [r for r in rows if r[0] < 100]))).toPandas()
    merged = shorter.merge(tech, on=["date", "ticker"], suffixes=("", "_full"))
    assert len(merged) == len(shorter)
    for c in ["ret_7d", "ret_30d", "vol_30d", "mdd_90d"]:
        assert np.allclose(merged[c], merged[f"{c}_full"], rtol=0, atol=0)


def test_drawdown_screen_orders_by_depth_then_ticker(spark):
    latest = spark.createDataFrame(
        [(day(0), t, 1.0, 0.0, 0.1, 0.2, 0.1, m) for t, m in [("B", -0.3), ("A", -0.3), ("C", -0.1)]],
        "date date, ticker string, price double, ret_7d double, ret_30d double, vol_30d double, "
        "mom_30d double, mdd_90d double")
    out = [(r.rank, r.ticker) for r in panel.drawdown_screen(latest, k=2).orderBy("rank").collect()]
    assert out == [(1, "A"), (2, "B")]


def test_unpivot_keeps_dotted_names_and_nulls(spark):
    wide = spark.createDataFrame([(day(0), 1.0, None), (day(1), None, 2.0)],
                                 "date date, `A.NS` double, `B.B.L` double")
    out = collect(panel.unpivot_wide_prices(wide), "date", "ticker")
    assert out == [(day(0), "A.NS", 1.0), (day(0), "B.B.L", None), (day(1), "A.NS", None), (day(1), "B.B.L", 2.0)]


def test_unpivot_makes_no_projection_for_each_column(spark):
    names = [f"T`{i}.NS" for i in range(40)]
    wide = spark.createDataFrame([(day(0), *map(float, range(40)))], ["date", *names])
    long = panel.unpivot_wide_prices(wide)
    assert collect(long, "price") == [(day(0), name, float(i)) for i, name in enumerate(names)]
    assert "Expand" not in long._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_and_as_of(spark):
    df = prices_frame(spark, [(0, "A", 1.0), (5, "A", 2.0), (3, "B", 3.0)])
    assert collect(panel.latest_rows(df), "ticker") == [(day(5), "A", 2.0), (day(3), "B", 3.0)]
    assert collect(panel.rows_as_of(df, day(2)), "ticker") == [(day(0), "A", 1.0)]
