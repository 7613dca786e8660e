"""The price panel: calendar alignment, technical factors and latest rows.

"N rows" always means N rows of the aligned calendar, so every window here is
a ``rowsBetween`` frame over ``Window.partitionBy("ticker").orderBy("date")``.
After de-duplication a ticker holds at most one row per session, so a
ticker's partition is bounded by the length of the calendar, whatever the
size of the landed tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import TECHNICAL
from ..functions.columns import ratio_minus_one
from .common import MAX_BROADCAST_ROWS, broadcast_if_small


def by_ticker() -> Window:
    """Each ticker's rows in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def align_calendar(prices: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, by: list[str] | None = None) -> DataFrame:
    """Give each ticker a row on every date of the combined calendar, from its
    first non-null price on, carrying the last non-null price forward.

    The calendar (distinct dates with any prices row, NULL prices included)
    has one row per session day; it is counted and then broadcast.  Each
    ticker's first date is joined to it with a range condition, giving the
    ticker's grid.  Grid rows and price rows are then unioned and a single
    window per ticker fills prices forward, so the fill costs one shuffle by
    ticker.  A calendar too large to broadcast takes an equi-join path instead.

    With ``by``, columns that are the same on all of a ticker's rows, each group
    of tickers has a calendar of its own.
    """
    by = by or []
    calendar = prices.select(*by, "date").distinct()
    firsts = (prices.where(F.col("price").isNotNull())
              .groupBy("ticker", *by).agg(F.min("date").alias("first_date")))
    cal, small = broadcast_if_small(calendar, max_broadcast_rows)
    if small:
        same = [cal[c] == firsts[c] for c in by]
        grid = firsts.join(cal, [*same, cal["date"] >= firsts["first_date"]]).select("ticker", "date")
    else:
        last = calendar.agg(F.max("date")).first()[0]
        days = firsts.select("ticker", *by, F.explode(F.sequence("first_date", F.lit(last))).alias("date"))
        grid = days.join(calendar, [*by, "date"]).select("ticker", "date")
    rows = (grid.select("ticker", "date", F.lit(None).cast("double").alias("price"), F.lit(1).alias("_grid"))
            .unionByName(prices.select("ticker", "date", "price", F.lit(0).alias("_grid"))))
    fill = Window.partitionBy("ticker").orderBy("date", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("price", F.last("price", ignorenulls=True).over(fill))
            .where(F.col("_grid") == 1)
            .select("date", "ticker", "price"))


def technical_factors(aligned: DataFrame) -> DataFrame:
    """7- and 30-row returns, 30-row volatility of the 7-row return (sample
    std, at least 5 values), momentum (= 30-row return) and the drawdown from
    the 90-row peak; rows missing any factor (each ticker's first 30) dropped."""
    p = F.col("price")
    step1 = aligned.select(
        "date", "ticker", "price",
        ratio_minus_one(p, F.lag(p, 7).over(by_ticker())).alias("ret_7d"),
        ratio_minus_one(p, F.lag(p, 30).over(by_ticker())).alias("ret_30d"),
        ratio_minus_one(p, F.max(p).over(by_ticker().rowsBetween(-89, 0))).alias("mdd_90d"),
    )
    w30 = by_ticker().rowsBetween(-29, 0)
    r7 = F.col("ret_7d")
    vol = F.when(F.count(r7).over(w30) >= 5, F.stddev_samp(r7).over(w30))
    return (step1.select("date", "ticker", "price", "ret_7d", "ret_30d", vol.alias("vol_30d"),
                         F.col("ret_30d").alias("mom_30d"), "mdd_90d")
            .dropna(subset=TECHNICAL))


def latest_rows(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Each key's row with the greatest ``order`` value (unique per key), all
    columns kept.  Spark runs the rank-1 filter as a group limit on each map
    partition before the shuffle, so a hot key ships one row per partition;
    input already partitioned by ``key`` (the panel windows) is not
    shuffled again."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rows_as_of(df: DataFrame, as_of, key: str = "ticker", order: str = "date") -> DataFrame:
    """Point-in-time snapshot: each key's latest row dated on or before ``as_of``."""
    return latest_rows(df.where(F.col(order) <= F.lit(as_of).cast("date")), key, order)


def top_ranked(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.  The limit runs as
    a distributed top-k, and only ``k`` rows are ranked afterwards."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def drawdown_screen(latest: DataFrame, k: int = 20) -> DataFrame:
    """Issuers furthest below their 90-row peak on their latest date."""
    ranked = top_ranked(latest, k, [F.col("mdd_90d").asc(), F.col("ticker").asc()])
    return ranked.select("rank", "ticker", "date", "price", "mdd_90d", "ret_30d", "vol_30d")


def unpivot_wide_prices(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """A wide sheet (a date column plus one price column per ticker, named as
    the ticker) to long ``(date, ticker, price)`` rows; nothing filled or dropped."""
    tickers = [c for c in wide.columns if c != date_col]
    if not tickers:
        return wide.select(F.col(date_col).alias("date"), F.lit(None).cast("string").alias("ticker"),
                           F.lit(None).cast("double").alias("price")).where(F.lit(False))
    # One array for each row and one expression for all columns: a projection and a call for each take minutes on wide sheets.
    names = F.from_json(F.lit(json.dumps(tickers)), "array<string>")
    quoted = [t.replace("`", "``") for t in tickers]
    cells = F.expr("array(" + ", ".join(f"CAST(`{t}` AS DOUBLE)" for t in quoted) + ")")
    long = wide.select(F.col(f"`{date_col}`").alias("date"), F.posexplode(cells).alias("place", "price"))
    return long.select("date", names[F.col("place")].alias("ticker"), "price")


def return_dispersion(tech: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: row count and approximate 10th/50th/90th percentiles of the
    30-row return (rank error at most ``n / accuracy``)."""
    q = F.percentile_approx("ret_30d", [0.1, 0.5, 0.9], accuracy)
    return (tech.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
