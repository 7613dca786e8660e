"""Data profiles: panel summary, feature correlations, issuer coverage and the
keyed merge of issuer reference data."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import FEATURES
from ..functions.columns import nan_to_null
from .news import dedup_items


def panel_summary(labeled: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Row counts of the labelled panel and of the train/test split, one row."""
    a = labeled.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_if(F.col("gdp_growth").isNull() | F.col("inflation").isNull()).alias("null_macro_rows"),
        F.count_if(F.col("news_sent_count").isNull()).alias("no_news_rows"),
        F.count_if(F.col("fwd_ret_30d").isNull()).alias("null_fwd_rows"),
        F.count_if(F.col("distress") == 1).alias("distress_rows"))
    train, test = F.col("split") == "train", F.col("split") == "test"
    pos = F.col("distress") == 1
    b = split_rows.agg(
        F.count(F.lit(1)).alias("complete_rows"),
        F.count_if(train).alias("train_rows"), F.count_if(test).alias("test_rows"),
        F.count_if(train & pos).alias("train_positives"), F.count_if(test & pos).alias("test_positives"))
    counts = {**a.first().asDict(), **b.first().asDict()}
    names = a.columns + b.columns
    schema = ", ".join(f"{c} long" for c in names)
    return labeled.sparkSession.createDataFrame([tuple(counts[c] for c in names)], schema)


def feature_correlations(rows: DataFrame) -> DataFrame:
    """Pearson correlation of each of the 45 feature pairs, in one pass; NULL
    when either column is constant."""
    pairs = list(combinations(FEATURES, 2))
    row = rows.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}")
                     for a, b in pairs])
    stacked = F.stack(F.lit(len(pairs)), *[x for a, b in pairs for x in (F.lit(a), F.lit(b), F.col(f"{a}__{b}"))])
    long = row.select(stacked.alias("feature_a", "feature_b", "corr"))
    return long.select("feature_a", "feature_b", nan_to_null("corr").alias("corr"))


def issuer_coverage(issuers: DataFrame, prices: DataFrame, headlines: DataFrame) -> DataFrame:
    """Per issuer: first and last priced session, session count, distinct
    headline items and dated items (0 when none)."""
    priced = (prices.where(F.col("price").isNotNull())
              .groupBy("ticker")
              .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                   F.count(F.lit(1)).alias("sessions")))
    items = (dedup_items(headlines.select("item_id", "ticker", "published_utc"))
             .groupBy("ticker")
             .agg(F.count(F.lit(1)).alias("headlines"),
                  F.count("published_utc").alias("dated_headlines")))
    out = issuers.select("ticker").join(priced, "ticker", "left").join(items, "ticker", "left")
    return out.select("ticker", "first_date", "last_date",
                      F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                      F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"),
                      F.coalesce("dated_headlines", F.lit(0)).cast("long").alias("dated_headlines"))


def keyed_merge(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join two frames on one key column for any join type, NULL keys matching
    each other, with one key column from whichever side has it, sorted by key."""
    if how not in ("left", "inner", "right", "outer", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    l = left.withColumnRenamed(key, "_lk")
    r = right.withColumnRenamed(key, "_rk")
    joined = l.join(r, l["_lk"].eqNullSafe(r["_rk"]), how)
    others = [c for c in l.columns if c != "_lk"] + [c for c in r.columns if c != "_rk"]
    return joined.select(F.coalesce("_lk", "_rk").alias(key), *others).orderBy(F.col(key).asc_nulls_first())


def feature_availability(labeled: DataFrame) -> DataFrame:
    """Per model feature: rows with a value, their share of all rows, and the
    first and last date with a value.  Shows at a glance which input leaves
    the complete cases empty (for instance a macro series that stops early or
    news that only covers recent months).  One aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in FEATURES:
        present = F.col(f).isNotNull()
        aggs += [F.count_if(present).alias(f"n_{f}"), F.min(F.when(present, F.col("date"))).alias(f"a_{f}"),
                 F.max(F.when(present, F.col("date"))).alias(f"b_{f}")]
    row = labeled.agg(*aggs)
    stacked = F.stack(F.lit(len(FEATURES)), *[x for i, f in enumerate(FEATURES)
                                             for x in (F.lit(f), F.lit(i + 1), F.col(f"n_{f}"), F.col(f"a_{f}"),
                                                       F.col(f"b_{f}"))])
    long = row.select("_rows", stacked.alias("feature", "position", "rows_present", "first_date", "last_date"))
    return long.select("feature", F.col("position").cast("int"), "rows_present",
                       F.try_divide(F.col("rows_present").cast("double"), F.col("_rows")).alias("share_present"),
                       "first_date", "last_date")


def drawdown_breadth(tech: DataFrame, issuers: DataFrame, cut: float = -0.20) -> DataFrame:
    """Per sector and date: issuers with a technical row, how many sit more
    than ``-cut`` below their 90-row peak, and that share.  Issuers without a
    reference row or sector count under a NULL sector."""
    ref = issuers.select("ticker", "sector").dropDuplicates(["ticker"])
    rows = tech.select("ticker", "date", "mdd_90d").join(ref, "ticker", "left")
    return (rows.groupBy("sector", "date")
            .agg(F.count(F.lit(1)).alias("issuers"), F.count_if(F.col("mdd_90d") < cut).alias("in_drawdown"))
            .withColumn("share", F.col("in_drawdown") / F.col("issuers")))
