"""Headline archive: de-duplication, daily sentiment aggregates and reports.

The archive is skewed (one issuer can own a large share of all items), so
every per-issuer result here is an aggregation that combines map-side or a
per-issuer top-k that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null, utc_day
from .panel import top_ranked

NEGATIVE_CUT = -0.2  # a headline is "clearly negative" strictly below this score

# Scores are summed as decimals: the sum is exact, so the mean does not depend
# on how rows are spread over partitions or micro-batches.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(score: Column) -> Column:
    return F.sum(score.cast(EXACT_SUM_TYPE))


def exact_mean(score: Column) -> Column:
    """Mean of the non-null values, from an exact sum (NULL when none)."""
    return exact_sum(score).cast("double") / F.count(score)


def dedup_items(headlines: DataFrame) -> DataFrame:
    """One row per ``item_id``; copies of a story filed under other tickers
    have their own ids and stay.

    Rows sharing an ``item_id`` are identical re-deliveries, so grouping by
    the columns at hand gives one row per id.  It runs as a hash aggregate
    that collapses copies map-side before the shuffle; project the columns
    you need first to keep that shuffle narrow.  Floating-point columns are
    carried with ``first`` rather than grouped on, so values such as -0.0
    come out exactly as landed.
    """
    floats = [f.name for f in headlines.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return headlines.distinct()
    keys = [c for c in headlines.columns if c not in floats]
    deduped = headlines.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats])
    return deduped.select(*headlines.columns)


def dated_items(headlines: DataFrame, columns: tuple = ("item_id", "ticker", "published_utc", "title",
                                                           "sentiment", "link")) -> DataFrame:
    """De-duplicated items that have a publication time; NaN scores as NULL."""
    dated = dedup_items(headlines.where(F.col("published_utc").isNotNull()).select(*columns))
    return dated.withColumn("sentiment", nan_to_null("sentiment")) if "sentiment" in columns else dated


def sentiment_aggregates(score: Column) -> list[Column]:
    """Mean of the scored items, number scored, and the share of all items
    strictly below the negative cut (unscored items stay in the denominator)."""
    return [
        exact_mean(score).alias("news_sent_mean"),
        F.count(score).alias("news_sent_count"),
        (F.sum(F.when(score < NEGATIVE_CUT, 1.0).otherwise(0.0)) / F.count(F.lit(1))).alias("news_sent_neg_rate"),
    ]


def daily_sentiment(items: DataFrame) -> DataFrame:
    """Per ``(ticker, UTC day)``: item count and the three sentiment aggregates.
    ``items`` needs ``ticker``, ``published_utc`` and ``sentiment``."""
    return (items.select("ticker", utc_day("published_utc").alias("date"), nan_to_null("sentiment").alias("s"))
            .groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("items"), *sentiment_aggregates(F.col("s"))))


def news_daily(headlines: DataFrame) -> DataFrame:
    """Daily sentiment aggregates of the dated, de-duplicated archive."""
    return daily_sentiment(dated_items(headlines, ("item_id", "ticker", "published_utc", "sentiment")))


def news_recent(headlines: DataFrame, as_of, lookback_days: int = 90) -> DataFrame:
    """Items published at or after 00:00 UTC of ``as_of - lookback_days``; no
    upper bound.  The cut-off is a constant, so it reaches the Parquet scan."""
    since = F.to_timestamp(F.date_sub(F.lit(as_of).cast("date"), lookback_days))
    recent = headlines.where(F.col("published_utc") >= since)
    return (dedup_items(recent.select("item_id", "ticker", "published_utc", "title", "sentiment", "link"))
            .withColumn("sentiment", nan_to_null("sentiment")))


def recent_headlines(headlines: DataFrame, k: int = 50, ticker: str | None = None) -> DataFrame:
    """Each ticker's ``k`` newest items: newest first, then link (NULLs last),
    title and item id.  Spark applies the per-ticker limit before the shuffle,
    so a heavily covered issuer contributes at most ``k`` rows per task."""
    items = dated_items(headlines)
    if ticker is not None:
        items = items.where(F.col("ticker") == ticker)
    order = Window.partitionBy("ticker").orderBy(
        F.col("published_utc").desc(), F.col("link").asc_nulls_last(), F.col("title").asc(),
        F.col("item_id").asc())
    return (items.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("ticker", "rank", "item_id", "published_utc", "title", "sentiment", "link"))


def headline_reach(headlines: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per ticker and UTC month: exact item count and a HyperLogLog estimate of
    distinct non-null links (standard error below 1% with 2^14 registers).

    A sketch lists the links until there are many and only then takes all its
    registers, so the many issuer-months with few links need a few bytes each."""
    items = dated_items(headlines, ("item_id", "ticker", "published_utc", "link"))
    link = F.when(F.col("link").isNotNull(), F.xxhash64("link"))
    return (items.groupBy("ticker", F.trunc(utc_day("published_utc"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(link, log2_registers)).alias("approx_links")))


def negative_news_spikes(daily: DataFrame, k: int = 100, min_items: int = 10) -> DataFrame:
    """Issuer-days with the highest negative share among days with at least
    ``min_items`` items."""
    order = [F.col("news_sent_neg_rate").desc(), F.col("items").desc(), F.col("ticker").asc(),
             F.col("date").asc()]
    ranked = top_ranked(daily.where(F.col("items") >= min_items), k, order)
    return ranked.select("rank", "ticker", "date", "items", "news_sent_neg_rate", "news_sent_mean")
