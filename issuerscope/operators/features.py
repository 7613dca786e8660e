"""The issuer-day feature table and the distress labels built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import FEATURES
from ..functions.columns import ratio_minus_one
from .panel import by_ticker

NEWS_COLUMNS = ["news_sent_mean", "news_sent_count", "news_sent_neg_rate"]


def attach_news(rows: DataFrame, daily: DataFrame | None) -> DataFrame:
    """Left-join same-day news aggregates on ``(ticker, date)``.

    A day without news gets NULL in all three columns (the count included);
    with no news input at all (``daily`` is None) the count is 0 and the
    others NULL.  News on dates without a feature row is not used.
    """
    if daily is None:
        return (rows.withColumn("news_sent_mean", F.lit(None).cast("double"))
                .withColumn("news_sent_count", F.lit(0).cast("long"))
                .withColumn("news_sent_neg_rate", F.lit(None).cast("double")))
    return rows.join(daily.select("ticker", "date", *NEWS_COLUMNS), ["ticker", "date"], "left") \
               .select(*rows.columns, *NEWS_COLUMNS)


def label_distress(features: DataFrame, horizon: int = 30, threshold: float = -0.10) -> DataFrame:
    """Add ``fwd_ret_30d`` (price ``horizon`` rows later / price - 1; NULL when
    unknown or the price is 0) and ``distress`` (1 when ``fwd_ret_30d <=
    threshold``, else 0, also when unknown).  The column name is fixed
    whatever the horizon."""
    p = F.col("price")
    fwd = ratio_minus_one(F.lead(p, horizon).over(by_ticker()), p)
    return (features.withColumn("fwd_ret_30d", fwd)
            .withColumn("distress", F.when(F.col("fwd_ret_30d") <= F.lit(threshold), 1).otherwise(0)))


def known_labels(labeled: DataFrame) -> DataFrame:
    """Labeled rows whose forward return is known (the unlabeled tail dropped)."""
    return labeled.where(F.col("fwd_ret_30d").isNotNull())


def complete_cases(labeled: DataFrame) -> DataFrame:
    """Rows with all ten model features and the label present."""
    return labeled.dropna(subset=FEATURES + ["distress"])


def impute_zero(labeled: DataFrame) -> DataFrame:
    """Replace every NULL model feature by 0 (as at scoring)."""
    return labeled.select(*[F.coalesce(F.col(c), F.lit(0).cast(labeled.schema[c].dataType)).alias(c)
                            if c in FEATURES else F.col(c) for c in labeled.columns])


def distress_episodes(labeled: DataFrame) -> DataFrame:
    """Maximal runs of consecutive distress rows per ticker (rows, not days),
    with start, end, length and the worst forward return.  One window marks
    run starts and numbers the runs; a grouped aggregate summarises them."""
    d = F.col("distress")
    start = (d == 1) & (F.coalesce(F.lag(d).over(by_ticker()), F.lit(0)) != 1)
    runs = (labeled.select("ticker", "date", "distress", "fwd_ret_30d", start.cast("int").alias("_start"))
            .withColumn("_run", F.sum("_start").over(by_ticker().rowsBetween(Window.unboundedPreceding, 0)))
            .where(d == 1))
    return (runs.groupBy("ticker", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("rows"), F.min("fwd_ret_30d").alias("worst_fwd_ret"))
            .drop("_run"))
