"""The stages of the scoring flow as DataFrame functions over landed tables.

Each function returns a lazy DataFrame; nothing here reads the wall clock or
names a folder.  ``RawTables`` supplies the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import features as feat
from ..operators import macro, news, panel, prices
from ..sources.tables import RawTables

DEFAULT_COUNTRY = "IN"


def price_table(raw: RawTables, tickers=None, start=prices.DEFAULT_START) -> DataFrame:
    return prices.ingest_prices(raw.quotes, tickers, start)


def aligned_prices(raw: RawTables, tickers=None, start=prices.DEFAULT_START) -> DataFrame:
    return panel.align_calendar(price_table(raw, tickers, start))


def technical(raw: RawTables, tickers=None, start=prices.DEFAULT_START) -> DataFrame:
    return panel.technical_factors(aligned_prices(raw, tickers, start))


def macro_daily(raw: RawTables, country: str = DEFAULT_COUNTRY, end=None,
                publication_lag_days: int = 0) -> DataFrame:
    """Daily macro steps of one country; ``publication_lag_days`` delays each
    year's figure (0 keeps the 1 January dating)."""
    annual = macro.with_publication_lag(macro.ingest_macro(raw.macro_payloads, country),
                                        publication_lag_days)
    return macro.daily_steps(annual, end=end)


def country_macro_daily(raw: RawTables) -> DataFrame:
    pivot = macro.macro_pivot(raw.macro_payloads)
    annual = pivot.selectExpr("country", "make_date(year, 1, 1) AS date", "gdp_growth", "inflation")
    return macro.daily_steps(annual, keys=["country"])


def features_from(tech: DataFrame, macro_daily_df: DataFrame | None, daily_news: DataFrame | None) -> DataFrame:
    """Technical rows + same-date macro + same-day news aggregates."""
    return feat.attach_news(macro.attach_macro(tech, macro_daily_df), daily_news)


def features(raw: RawTables, tickers=None, start=prices.DEFAULT_START, country: str = DEFAULT_COUNTRY,
             macro_present: bool = True, news_present: bool = True) -> DataFrame:
    tech = technical(raw, tickers, start)
    m = macro_daily(raw, country) if macro_present else None
    n = news.news_daily(raw.headlines) if news_present else None
    return features_from(tech, m, n)


def labeled(raw: RawTables, horizon: int = 30, threshold: float = -0.10, tickers=None,
            start=prices.DEFAULT_START, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Labels are computed on the technical rows before the one-to-one macro
    and news joins, so the forward-looking window reuses the ticker
    partitioning of the technical windows."""
    tech = feat.label_distress(technical(raw, tickers, start), horizon, threshold)
    m = macro_daily(raw, country)
    rows = features_from(tech, m, news.news_daily(raw.headlines))
    cols = [c for c in rows.columns if c not in ("fwd_ret_30d", "distress")] + ["fwd_ret_30d", "distress"]
    return rows.select(*cols)
