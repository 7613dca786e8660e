"""Peers of an issuer: the tickers whose returns moved most like its own.

Tickers are dealt into blocks, and each pair of blocks is one matrix product.  With
a mask of the dates that a ticker has, the products give the sums over exactly the
common dates of every two tickers.  Each pair of blocks keeps only the best peers of
its tickers, so the full list of pairs is never written or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tickers in a block.
BLOCK = 512
#: Variances below this share of the squares lose digits in the sums, so those pairs are computed row by row.
FEW_DIGITS = 1e-7
OUTPUT = "ticker string, peer string, corr double, common_rows long"


def correlate(a: np.ndarray, b: np.ndarray) -> float:
    """Correlation of two series without gaps; NaN if either is constant."""
    if a.min() == a.max() or b.min() == b.max():
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def correlations(left: np.ndarray, right: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common rows of each column of ``left`` with each of ``right``; gaps are NaN."""
    sides = []
    for side in (left, right):
        mask = ~np.isnan(side)
        mean = np.nansum(side, axis=0) / np.maximum(mask.sum(axis=0), 1)
        sides.append((mask.astype(float), np.where(mask, side - mean, 0.0)))
    (has_a, a), (has_b, b) = sides
    n = has_a.T @ has_b
    rows = np.maximum(n, 1)
    sum_a, sum_b = a.T @ has_b, has_a.T @ b
    square_a, square_b = (a * a).T @ has_b, has_a.T @ (b * b)
    spread_a, spread_b = square_a - sum_a**2 / rows, square_b - sum_b**2 / rows
    weak = (spread_a <= FEW_DIGITS * square_a) | (spread_b <= FEW_DIGITS * square_b)
    corr = (a.T @ b - sum_a * sum_b / rows) / np.sqrt(np.where(weak, 1.0, spread_a * spread_b))
    for i, j in np.argwhere(weak & (n >= min_rows)):
        both = ~np.isnan(left[:, i]) & ~np.isnan(right[:, j])
        corr[i, j] = correlate(left[both, i], right[both, j])
    return np.where(n >= min_rows, np.clip(corr, -1, 1), np.nan), n


def block_peers(k: int, min_rows: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The best ``k`` peers that each ticker of two blocks has in the other one (or in its own, if they are one)."""
    def best(names: np.ndarray, others: np.ndarray, corr: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
        value = np.where(np.isnan(corr) | (names[:, None] == others[None, :]), -np.inf, corr)
        place = np.argsort(-value, axis=1, kind="stable")[:, :k]  # ``others`` are sorted, so ties go by name
        found = np.take_along_axis(value, place, 1)
        row, column = np.nonzero(found > -np.inf)
        peer = place[row, column]
        return pd.DataFrame({"ticker": names[row], "peer": others[peer], "corr": found[row, column],
                             "common_rows": rows[row, peer].astype(np.int64)})

    def peers(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ticker")
        days = np.unique(np.concatenate(series["days"].to_numpy()))
        table = np.full((len(days), len(series)), np.nan)
        for column, (at, values) in enumerate(zip(series["days"], series["returns"])):
            table[np.searchsorted(days, at), column] = values
        names, first = series["ticker"].to_numpy(object), (series["block"] == series["low"]).to_numpy()
        second = (series["block"] == series["high"]).to_numpy()
        corr, rows = correlations(table[:, first], table[:, second], min_rows)
        found = [best(names[first], names[second], corr, rows)]
        if not (first & second).any():
            found.append(best(names[second], names[first], corr.T, rows.T))
        return pd.concat(found)
    return peers


def issuer_peers(technical: DataFrame, k: int = 10, min_rows: int = 90, block_size: int = BLOCK) -> DataFrame:
    """``(ticker, rank, peer, corr, common_rows)``: each ticker's ``k`` peers with the highest correlation
    of 7-row returns over the dates that both have; equal ones by name.

    Pairs with fewer than ``min_rows`` common dates, or with a constant return on either
    side, are left out.  ``technical`` has a row for each ticker and date.
    """
    series = (technical.groupBy("ticker").agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret_7d")).alias("rows"))
              .select("ticker", F.col("rows.day").alias("days"), F.col("rows.ret_7d").alias("returns"))).checkpoint()
    blocks = 1 + (series.count() - 1) // block_size if not series.isEmpty() else 1
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("other")
    found = pairs.groupBy("low", "high").applyInPandas(block_peers(k, min_rows), OUTPUT)
    order = Window.partitionBy("ticker").orderBy(F.desc("corr"), "peer")
    return (found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("ticker", "rank", "peer", "corr", "common_rows"))
