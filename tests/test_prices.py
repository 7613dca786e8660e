"""Current price versions, quote checks and in-place upserts.  Quotes built
here are made up for the tests."""

import datetime as dt

from issuerscope.operators import prices
from issuerscope.schemas import QUOTES

D = dt.date(2024, 1, 2)
T0 = dt.datetime(2024, 1, 2, 20)


def quotes(spark, rows):
    return spark.createDataFrame(rows, QUOTES)


def q(ticker, adj, hours=0, day=D, volume=1):
    return (ticker, day, adj, 1.0, volume, T0 + dt.timedelta(hours=hours))


def test_latest_version_wins_even_when_null_and_nan_becomes_null(spark):
    rows = [q("A", 1.0), q("A", None, 5), q("B", float("nan")), q("C", 0.0), q("a", 2.0), q("A", 9.0, -3)]
    out = {r.ticker: r.price for r in prices.ingest_prices(quotes(spark, rows)).collect()}
    assert out == {"A": None, "B": None, "C": 0.0, "a": 2.0}


def test_result_ignores_row_order_and_repeats(spark):
    rows = [q("A", 1.0), q("A", 2.0, 1), q("B", 3.0)]
    base = sorted(map(tuple, prices.ingest_prices(quotes(spark, rows)).collect()))
    shuffled = quotes(spark, rows[::-1] + rows).repartition(3)
    assert sorted(map(tuple, prices.ingest_prices(shuffled).collect())) == base


def test_ticker_filter_is_exact(spark):
    rows = [q("ABC.ns", 1.0), q("ABC.NS", 2.0)]
    out = prices.ingest_prices(quotes(spark, rows), tickers=["ABC.NS"]).collect()
    assert [(r.ticker, r.price) for r in out] == [("ABC.NS", 2.0)]


def test_quarantine_reasons_and_copies(spark):
    rows = [q("A", None), q("A", None), q("B", -1.0), q("C", 1.0), q("C", 1.0), q("C", 1.0), q("D", 2.0),
            q("E", float("nan"))]
    quarantine, valid = prices.validate_quotes(quotes(spark, rows))
    got = sorted((r.ticker, r.reason) for r in quarantine.collect())
    assert got == [("A", "missing_price"), ("A", "missing_price"), ("B", "non_positive_price"),
                   ("C", "duplicate"), ("C", "duplicate"), ("E", "missing_price")]
    assert sorted(r.ticker for r in valid.collect()) == ["C", "D"]


def test_quarantine_keeps_negative_zero(spark):
    quarantine, _ = prices.validate_quotes(quotes(spark, [q("A", -0.0), q("A", 0.0)]))
    assert sorted(str(r.adj_close) for r in quarantine.collect()) == ["-0.0", "0.0"]


def test_replicate_spreads_large_counts_exactly(spark):
    from issuerscope.operators.common import replicate
    df = spark.createDataFrame([("x", 250_001), ("y", 3), ("z", 0)], "k string, n long")
    out = replicate(df, "n", chunk=100_000).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {"x": 250_001, "y": 3}


def test_restatements(spark):
    rows = [q("A", 1.0), q("A", 1.0), q("A", float("nan"), 2), q("B", 5.0)]
    (r,) = prices.restated_price_audit(quotes(spark, rows)).collect()
    assert (r.ticker, r.versions, r.first_price, r.last_price) == ("A", 2, 1.0, None)


def test_late_rows(spark):
    rows = [q("A", 1.0), q("A", 1.0, 20), q("A", 1.0, 24 * 10)]
    (r,) = prices.late_quote_report(quotes(spark, rows)).collect()
    assert (r.rows, r.late_rows, r.max_lag_days) == (3, 1, 10)
