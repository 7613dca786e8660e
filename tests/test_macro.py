"""Macro payload flattening, pivot and daily step series.  The payloads here,
broken ones included, are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from issuerscope.operators import macro

TS = dt.datetime(2025, 7, 1)


def payloads(spark, rows):
    return spark.createDataFrame(rows, "country string, indicator string, fetched_at timestamp, payload string")


def test_bad_payloads_give_no_rows_and_a_reason(spark):
    rows = [("IN", "X", TS, "{}"), ("IN", "X", TS, '[{"message":"x"}]'), ("IN", "X", TS, "[{},null]"),
            ("IN", "X", TS, None), ("IN", "X", TS, ""), ("IN", "X", TS, "not json"),
            ("IN", "X", TS, '[{"page":1},[{"date":"20x1","value":1},{"date":"2019","value":"n/a"},'
                            '{"date":2018,"value":1},{"date":"2017","value":null},null,7]]')]
    p = payloads(spark, rows)
    assert macro.payload_entries(p).count() == 0
    reasons = [r.reason for r in macro.payload_quarantine(p).collect()]
    assert sorted(reasons) == sorted(["bad_shape", "bad_shape", "bad_shape", "missing", "missing", "not_json",
                                      "no_values"])


def test_entries_keep_duplicates_and_numbers_only(spark):
    p = payloads(spark, [("IN", "X", TS, '[{"page":1},[{"date":"2020","value":1.5},{"date":"2020","value":2},'
                                         '{"date":"2021","value":-3e0}]]')])
    out = sorted((r.year, r.value) for r in macro.payload_entries(p).collect())
    assert out == [(2020, 1.5), (2020, 2.0), (2021, -3.0)]


def test_pivot_means_duplicates_and_uses_latest_fetch(spark):
    gdp, cpi = "NY.GDP.MKTP.KD.ZG", "FP.CPI.TOTL.ZG"
    later = TS + dt.timedelta(days=1)
    p = payloads(spark, [
        ("IN", gdp, TS, '[{},[{"date":"2020","value":1},{"date":"2020","value":3}]]'),
        ("IN", cpi, TS, '[{},[{"date":"2020","value":9}]]'),
        ("IN", cpi, later, '[{"message":"x"}]'),
        ("IN", "SL.UEM.TOTL.ZS", TS, '[{},[{"date":"2020","value":5}]]'),
    ])
    out = macro.macro_pivot(p).collect()
    assert [(r.country, r.year, r.gdp_growth, r.inflation) for r in out] == [("IN", 2020, 2.0, 9.0)]


def test_daily_steps_whole_row_and_stop(spark):
    annual = spark.createDataFrame([(dt.date(2018, 1, 1), 1.0, 2.0), (dt.date(2020, 1, 1), 3.0, None),
                                    (dt.date(2021, 1, 1), 4.0, 5.0)], "date date, gdp_growth double, inflation double")
    daily = {r.date: (r.gdp_growth, r.inflation) for r in macro.daily_steps(annual).collect()}
    assert daily[dt.date(2019, 6, 1)] == (1.0, 2.0)
    assert daily[dt.date(2020, 3, 1)] == (3.0, None)
    assert daily[dt.date(2021, 1, 1)] == (4.0, 5.0)
    assert dt.date(2021, 1, 2) not in daily
    assert min(daily) == dt.date(2018, 1, 1) and len(daily) == (dt.date(2021, 1, 1) - dt.date(2018, 1, 1)).days + 1
    open_ended = macro.daily_steps(annual, end="2021-03-31")
    assert open_ended.agg(F.max("date")).first()[0] == dt.date(2021, 3, 31)
    cut = macro.daily_steps(annual, end="2019-12-31")
    assert cut.agg(F.max("date")).first()[0] == dt.date(2019, 12, 31)
    assert macro.daily_steps(annual.where(F.lit(False))).count() == 0


def test_skipped_indicator_is_reported(spark, caplog):
    gdp, cpi = "NY.GDP.MKTP.KD.ZG", "FP.CPI.TOTL.ZG"
    p = payloads(spark, [("IN", gdp, TS, '[{},[{"date":"2020","value":1}]]'),
                         ("IN", cpi, TS, '[{},[{"date":"2020","value":9}]]'),
                         ("IN", cpi, TS + dt.timedelta(days=1), None)])
    with caplog.at_level("WARNING"):
        skipped = macro.warn_unusable(p, "IN")
    assert skipped == [(cpi, "missing")]
    assert "FP.CPI.TOTL.ZG" in caplog.text
    assert macro.unusable_indicators(p, "XX") == [(cpi, "no_download"), (gdp, "no_download")]
    rows = macro.ingest_macro(p, "IN").collect()
    assert [(r.gdp_growth, r.inflation) for r in rows] == [(1.0, 9.0)]


def test_publication_lag_delays_each_year(spark):
    annual = spark.createDataFrame([(dt.date(2018, 1, 1), 1.0, 2.0), (dt.date(2019, 1, 1), 3.0, 4.0)],
                                   "date date, gdp_growth double, inflation double")
    daily = {r.date: r.gdp_growth for r in macro.daily_steps(macro.with_publication_lag(annual, 120)).collect()}
    assert min(daily) == dt.date(2018, 5, 1)
    assert daily[dt.date(2019, 4, 30)] == 1.0 and daily[dt.date(2019, 5, 1)] == 3.0
