"""How far the distribution of the model's inputs and scores has moved.

The values of all columns are cut at the tenths of their training values.
The population stability index then compares the shares of the bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import running_totals

LEAST_SHARE = 0.0001  # emptier bins count as this share, so that the index stays finite


def long_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``(name, value)`` for each of ``columns`` in every row, nulls included."""
    pairs = [x for c in columns for x in (F.lit(c), F.col(c).cast("double"))]
    return rows.select(F.stack(F.lit(len(columns)), *pairs).alias("name", "value"))


def quantile_edges(values: DataFrame, bins: int = 10) -> DataFrame:
    """``(name, edges)``: edge k is the smallest value with at least k / ``bins`` of its name's values at or below it.

    Exact.  Distinct values are counted first and then ranked over all names
    at once, so neither a frequent value nor a name needs a task of its own.
    """
    counts = values.where(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count("*").alias("n"))
    ranked = running_totals(counts.select(F.struct("name", "value").alias("key"), "n"), "key", ["n"])
    ranked = ranked.select("key.name", "key.value", "n", "n_before", "n_upto")
    names = ranked.groupBy("name").agg(F.min("n_before").alias("_first"), F.sum("n").alias("_all"))
    reached = (F.col("n_upto") - F.col("_first")) * bins
    edges = [F.min(F.when(reached >= k * F.col("_all"), F.col("value"))) for k in range(1, bins)]
    return ranked.join(F.broadcast(names), "name").groupBy("name").agg(F.array(*edges).alias("edges"))


def distribution_shift(train: DataFrame, recent: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Per column: values on both sides, the share of recent nulls, and the stability index.

    The index is null where either side has no value."""
    past, now = long_values(train, columns), long_values(recent, columns)
    both = past.withColumn("recent", F.lit(False)).unionByName(now.withColumn("recent", F.lit(True)))
    # One row of edges a column.
    binned = both.join(F.broadcast(quantile_edges(past, bins)), "name", "left").withColumn(
        "bin", F.when(F.col("value").isNotNull(), F.size(F.filter("edges", lambda e: e < F.col("value")))))
    known = F.col("value").isNotNull()
    sizes = binned.groupBy("name").agg(
        F.count_if(known & ~F.col("recent")).alias("train_rows"), F.count_if(known & F.col("recent")).alias("recent_rows"),
        F.count_if(F.col("recent")).alias("_recent"),
        *[F.count_if((F.col("bin") == b) & (F.col("recent") == side)).alias(f"_{side}_{b}")
          for b in range(bins) for side in (False, True)])
    psi = F.lit(0.0)
    for b in range(bins):
        p = F.greatest(F.try_divide(F.col(f"_False_{b}"), F.col("train_rows")), F.lit(LEAST_SHARE))
        q = F.greatest(F.try_divide(F.col(f"_True_{b}"), F.col("recent_rows")), F.lit(LEAST_SHARE))
        psi = psi + (q - p) * F.ln(q / p)
    return sizes.select(F.col("name").alias("feature"), "train_rows", "recent_rows",
                        F.try_divide(F.col("_recent") - F.col("recent_rows"), F.col("_recent")).alias("recent_null_rate"),
                        F.when((F.col("train_rows") > 0) & (F.col("recent_rows") > 0), psi).alias("psi"))
