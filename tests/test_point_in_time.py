"""The features of a day equal those built from nothing but the data landed by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from issuerscope.operators import news, panel, point_in_time, prices
from issuerscope.operators.features import attach_news
from issuerscope.plans import jobs
from issuerscope.sources.tables import RawTables

from .conftest import ODD, SF


def rounded(rows):
    return {(r.ticker, r.date): [None if v is None else pytest.approx(v, rel=1e-9, abs=1e-12) for v in r[2:]] for r in rows}


@pytest.mark.parametrize("folder", [SF, ODD])
def test_rows_equal_features_of_the_data_cut_at_their_day(spark, folder):
    raw = RawTables(spark, folder)
    quotes = prices.select_quotes(raw.quotes)
    known = attach_news(point_in_time.factors_as_known(quotes), news.news_daily(point_in_time.headlines_as_known(raw.headlines))).checkpoint()
    days = [r[0] for r in quotes.select("trade_date").distinct().orderBy("trade_date").collect()]
    late = quotes.where("to_date(loaded_at) > trade_date").agg(F.min("loaded_at"), F.max(F.to_date("loaded_at"))).first()
    for day in [days[40], days[len(days) // 3], days[-200], late[0].date(), days[-1]]:
        end = F.lit(day + dt.timedelta(days=1)).cast("timestamp")
        cut = panel.technical_factors(panel.align_calendar(prices.current_versions(quotes.where(F.col("loaded_at") < end))))
        want = attach_news(cut.where(F.col("date") == day), news.news_daily(raw.headlines.where(F.col("fetched_at") < end)))
        assert rounded(known.where(F.col("date") == day).collect()) == rounded(want.collect()), day


def test_later_data_changes_no_earlier_row(spark):
    ts = lambda day, hour=20: dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)
    rows = [("A", ts(i).date(), 100.0 + i % 7, None, None, ts(i)) for i in range(60)]
    late = [("A", ts(20).date(), 1.0, None, None, ts(45)), ("A", ts(21).date(), None, None, None, ts(45)),
            ("B", (ts(30) - dt.timedelta(days=0)).date(), 5.0, None, None, ts(50))]
    schema = RawTables(spark, SF).quotes.schema
    before, after = (point_in_time.factors_as_known(spark.createDataFrame(r, schema)).collect() for r in (rows, rows + late))
    cut = ts(45).date()
    assert [r for r in before if r.date < cut] == [r for r in after if r.date < cut] and before != after
    assert point_in_time.factors_as_known(spark.createDataFrame([], schema)).count() == 0


def test_macro_values_wait_for_their_publication(spark):
    table = jobs.point_in_time_features(spark, SF)
    first = table.where("gdp_growth IS NOT NULL").groupBy(F.year("date").alias("year")).agg(F.max("gdp_growth").alias("value"))
    annual = {r.date.year: r.gdp_growth for r in jobs.ingest_macro(spark, SF).collect()}
    assert table.count() and all(r.value == annual[r.year - 2] for r in first.collect() if r.year - 2 in annual)
