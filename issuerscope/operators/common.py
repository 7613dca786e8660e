"""DataFrame building blocks used by several jobs.

* ``broadcast_if_small``: broadcast a side only after measuring it.
* ``replicate``: turn ``(row, n)`` into ``n`` rows without one task owning a
  hot row.
* ``running_totals``: exact global prefix sums in key order without moving
  all rows to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Largest side we broadcast after counting it.  Dimension tables such as the
# trading calendar (one row per session day) or the lexicon stay far below.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``(broadcast(df), True)`` when ``df`` has at most ``max_rows`` rows,
    else ``(df, False)`` so the caller can take its shuffle-join path."""
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def replicate(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count <= 0 vanish).

    Counts are first cut into chunks of at most ``chunk`` rows and the chunks
    are spread over the cluster, so a single row repeated a billion times is
    expanded by many tasks instead of one.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = (df.where(n > 0)
                .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))))
                .withColumn("_rows", F.least(n - F.col("_chunk") * chunk, F.lit(chunk))))
    big = chunks.where(F.col(count_col) > chunk).repartition(F.hash(*cols, "_chunk"))
    small = chunks.where(F.col(count_col) <= chunk)
    out = big.unionByName(small)
    return out.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_rows")))).select(*cols)


def running_totals(df: DataFrame, order_col: str, sum_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``<c>_before`` (sum over rows with a smaller ``order_col``),
    ``<c>_upto`` (inclusive) and ``<c>_total`` for each ``c`` in ``sum_cols``.

    ``df`` must be unique on ``order_col`` (aggregate first).  Rows are range
    partitioned on ``order_col`` (sampled bounds, so every partition gets a
    similar number of keys), each partition's totals (one row per partition)
    are turned into offsets, and a window inside each partition adds the local
    running sum.  No step puts all rows in one partition.  ``partitions``
    defaults to ``spark.sql.shuffle.partitions``.
    """
    checkpoint_root(df.sparkSession)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(partitions, order_col)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint())
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    # One row per partition: ordering these few rows in one place is cheap.
    w_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(F.lit(0))
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(w_parts), F.lit(0)).alias(f"_o_{c}")
                                       for c in sum_cols],
                            *[F.sum(f"_t_{c}").over(w_all).alias(f"{c}_total") for c in sum_cols])
    w_local = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_part")
    for c in sum_cols:
        upto = F.sum(c).over(w_local) + F.col(f"_o_{c}")
        out = out.withColumn(f"{c}_upto", upto).withColumn(f"{c}_before", F.col(f"{c}_upto") - F.col(c))
    return out.drop("_part", *[f"_o_{c}" for c in sum_cols])
