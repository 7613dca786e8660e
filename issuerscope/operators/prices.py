"""Quotes to prices: current versions, quality checks, restatements, upserts.

The landed quote table holds re-sent copies, restated versions (same ticker
and session, later ``loaded_at``) and late rows.  The prices table keeps, per
``(ticker, date)``, the adjusted close of the latest landed version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from .common import replicate

DEFAULT_START = "2018-01-01"


def select_quotes(quotes: DataFrame, tickers: Iterable[str] | None = None,
                  start: str | dt.date | None = DEFAULT_START) -> DataFrame:
    """Quotes of the chosen tickers (exact, case-sensitive) from ``start`` on.
    Both conditions reach the Parquet scan as pushed filters."""
    q = quotes
    if start is not None:
        q = q.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if tickers is not None:
        q = q.where(F.col("ticker").isin(list(tickers)))
    return q


def current_versions(quotes: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)``: the adjusted close of the version with the
    latest ``loaded_at`` (NaN as NULL), and that ``loaded_at``.

    Copies share ``(ticker, trade_date, loaded_at)`` and are identical, so ties
    cannot disagree.  The aggregation combines map-side, so re-sent copies and a
    hot ticker are reduced before the shuffle.
    """
    return (quotes
            .groupBy("ticker", "trade_date")
            .agg(F.max_by(nan_to_null("adj_close"), "loaded_at").alias("price"),
                 F.max("loaded_at").alias("loaded_at"))
            .select(F.col("trade_date").alias("date"), "ticker", "price", "loaded_at"))


def ingest_prices(quotes: DataFrame, tickers: Iterable[str] | None = None,
                  start: str | dt.date | None = DEFAULT_START) -> DataFrame:
    """The prices table ``(date, ticker, price)``: current version per session,
    one row even when the price is missing."""
    return current_versions(select_quotes(quotes, tickers, start)).drop("loaded_at")


def late_quote_report(quotes: DataFrame) -> DataFrame:
    """Per ticker: rows landed, rows landed more than one day after the session,
    and the largest landing delay in days."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("trade_date"))
    return (quotes.select("ticker", lag.alias("lag"))
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > 1).alias("late_rows"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def restated_price_audit(quotes: DataFrame) -> DataFrame:
    """Sessions whose adjusted close landed in two or more versions, with the
    first and the current version."""
    versions = (quotes.groupBy("ticker", "trade_date", "loaded_at")
                .agg(F.first(nan_to_null("adj_close"), ignorenulls=False).alias("price")))
    return (versions.groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.min_by("price", "loaded_at").alias("first_price"),
                 F.max_by("price", "loaded_at").alias("last_price"))
            .where(F.col("versions") >= 2))


QUOTE_COLUMNS = ["ticker", "trade_date", "adj_close", "close", "volume", "loaded_at"]


def validate_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed quotes into ``(quarantine, valid)``.

    A row gets the first reason that applies: ``missing_price`` (NULL or NaN
    adjusted close), ``non_positive_price`` (<= 0), ``duplicate`` (every copy
    beyond the first of a row identical in all columns).  The quarantine keeps
    the input columns as landed and lists a bad row as often as it occurs;
    ``valid`` holds each distinct good row once.

    Identical rows are counted with one aggregation (combined map-side), and the
    quarantine re-expands the counts with ``replicate``, which spreads a hot
    copy group over many tasks.  Prices are compared as text, because grouping
    on doubles would turn -0.0 into 0.0.
    """
    doubles = ["adj_close", "close"]
    keys = [F.col(c).cast("string").alias(f"_{c}") if c in doubles else c for c in QUOTE_COLUMNS]
    groups = quotes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in doubles])
    groups = groups.select(*QUOTE_COLUMNS, "_n")
    adj = F.col("adj_close")
    reason = (F.when(adj.isNull() | F.isnan(adj), F.lit("missing_price"))
               .when(adj <= 0, F.lit("non_positive_price")))
    tagged = groups.withColumn("reason", reason)
    bad_price = tagged.where(F.col("reason").isNotNull())
    dupes = (tagged.where(F.col("reason").isNull())
             .withColumn("_n", F.col("_n") - 1)
             .withColumn("reason", F.lit("duplicate")))
    quarantine = replicate(bad_price.unionByName(dupes), "_n").select(*QUOTE_COLUMNS, "reason")
    valid = tagged.where(F.col("reason").isNull()).select(*QUOTE_COLUMNS)
    return quarantine, valid


def merge_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of current versions into stored versions (both
    ``(date, ticker, price, loaded_at)``): per key the later ``loaded_at`` wins.
    Re-applying a batch changes nothing."""
    both = stored.select("date", "ticker", "price", "loaded_at").unionByName(
        batch.select("date", "ticker", "price", "loaded_at"))
    return (both.groupBy("ticker", "date")
            .agg(F.max_by("price", "loaded_at").alias("price"), F.max("loaded_at").alias("loaded_at"))
            .select("date", "ticker", "price", "loaded_at"))
