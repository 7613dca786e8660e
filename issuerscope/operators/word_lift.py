"""Headline words that come before distress more often than their issuers' usual rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from .common import broadcast_if_small
from .news import dedup_items

WORD = r"[\p{L}\p{M}]+"


def distress_words(headlines: DataFrame, labels: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per title word: items, items followed by distress, the number expected from
    the share of distress among all items of the same issuers, and their ratio.

    ``labels`` has ``(ticker, date, distress)``; items of other days are left out.
    """
    items = dedup_items(headlines.where(F.col("published_utc").isNotNull()).select("item_id", "ticker", "published_utc", "title"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(WORD), F.lit(0)), F.lower))
    labeled = (items.select("ticker", utc_day("published_utc").alias("date"), words.alias("words"))
               .join(labels.select("ticker", "date", "distress"), ["ticker", "date"]))
    # The empty word stands for the whole title, so one pass counts words and items of each issuer.
    counts = (labeled.select("ticker", "distress", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
              .groupBy("ticker", "word").agg(F.count("*").alias("n"), F.sum("distress").alias("d")).checkpoint())
    issuers, _ = broadcast_if_small(counts.where("word = ''").select("ticker", F.col("n").alias("_all"), F.col("d").alias("_distress")))
    usual = F.col("n") * F.col("_distress") / F.col("_all")
    found = (counts.where("word != ''").join(issuers, "ticker").groupBy("word")
             .agg(F.sum("n").alias("items"), F.sum("d").alias("distress_items"), F.sum(usual).alias("expected")))
    known, _ = broadcast_if_small(lexicon.groupBy(F.col("token").alias("word")).agg(F.max("valence").alias("valence")))
    return found.join(known, "word", "left").select(
        "word", "items", "distress_items", "expected", F.try_divide("distress_items", "expected").alias("lift"), "valence")
