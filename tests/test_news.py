"""Headline de-duplication, daily aggregates, recency and top-k reports.
Headline rows built here are made up for the tests."""

import datetime as dt

from issuerscope.operators import news
from issuerscope.schemas import HEADLINES


def item(i, ticker, published, sentiment=None, link=None, title="t"):
    return (i, ticker, ticker.split(".")[0], title, link, published, None, sentiment, "en",
            dt.datetime(2026, 1, 1))


def frame(spark, rows):
    return spark.createDataFrame(rows, HEADLINES)


def test_daily_aggregates_keep_unscored_items_in_the_rate(spark):
    t = dt.datetime(2024, 1, 1, 10)
    rows = [item(1, "A", t, -0.5), item(2, "A", t, -0.2), item(3, "A", t, 0.4), item(4, "A", t, None),
            item(4, "A", t, None), item(5, "A", None, -0.9)]
    (r,) = news.news_daily(frame(spark, rows)).collect()
    assert (r.items, r.news_sent_count) == (4, 3)
    assert abs(r.news_sent_mean - (-0.1)) < 1e-12
    assert r.news_sent_neg_rate == 0.25


def test_same_story_under_two_tickers_counts_for_each(spark):
    t = dt.datetime(2024, 1, 1, 23, 59, 59)
    rows = [item(1, "A", t, 0.1, "l"), item(2, "B", t, 0.1, "l")]
    out = sorted((r.ticker, r.date, r.items) for r in news.news_daily(frame(spark, rows)).collect())
    assert out == [("A", dt.date(2024, 1, 1), 1), ("B", dt.date(2024, 1, 1), 1)]


def test_recency_cutoff_is_inclusive_at_midnight(spark):
    cut = dt.datetime(2024, 3, 1)  # 2024-03-31 minus 30 days
    rows = [item(1, "A", cut), item(2, "A", cut - dt.timedelta(seconds=1)), item(3, "A", dt.datetime(2030, 1, 1))]
    kept = sorted(r.item_id for r in news.news_recent(frame(spark, rows), "2024-03-31", 30).collect())
    assert kept == [1, 3]


def test_recent_headlines_order_and_limit(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [item(1, "A", t, link="b"), item(2, "A", t, link=None), item(3, "A", t, link="a"),
            item(4, "A", t + dt.timedelta(hours=1)), item(5, "B", t)]
    out = [(r.ticker, r.rank, r.item_id) for r in news.recent_headlines(frame(spark, rows), k=3)
           .orderBy("ticker", "rank").collect()]
    assert out == [("A", 1, 4), ("A", 2, 3), ("A", 3, 1), ("B", 1, 5)]


def test_reach_estimate_is_close_for_small_counts(spark):
    t = dt.datetime(2024, 1, 5)
    rows = [item(i, "A", t, link=f"l{i % 30}") for i in range(120)] + [item(500, "A", t, link=None)]
    (r,) = news.headline_reach(frame(spark, rows)).collect()
    assert r.items == 121 and abs(r.approx_links - 30) <= 2 and r.month == dt.date(2024, 1, 1)


def test_reach_keeps_no_full_registers_for_each_month(spark):
    plan = news.headline_reach(frame(spark, [item(1, "A", dt.datetime(2024, 1, 5), link="l")]))._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan.lower() and "approx_count_distinct" not in plan.lower()


def test_negative_spikes_need_enough_items(spark):
    daily = spark.createDataFrame([("A", dt.date(2024, 1, 1), 10, 0.5, -0.1), ("B", dt.date(2024, 1, 1), 9, 0.9, -0.5),
                                   ("C", dt.date(2024, 1, 2), 12, 0.5, 0.0)],
                                  "ticker string, date date, items long, news_sent_neg_rate double, "
                                  "news_sent_mean double")
    out = [(r.rank, r.ticker) for r in news.negative_news_spikes(daily, k=5, min_items=10).orderBy("rank").collect()]
    assert out == [(1, "C"), (2, "A")]
