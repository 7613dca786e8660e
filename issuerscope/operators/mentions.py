"""Issuers named in headlines, found through the rarest word of each name.

A title can only hold a name if it holds all its words.  So each name waits under
the one of its words that the fewest titles have, and a title is compared with the
names under its own words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small
from .news import dedup_items

LETTER = r"[\p{L}\p{Nd}]"
#: Words, and every other visible character by itself, so that names without letters have parts too.
PARTS = rf"({LETTER}+|[^\p{{L}}\p{{Nd}} ])"


def plain(text: Column) -> Column:
    """Lower case, with one blank for each run of white space of any kind and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)[\s\p{Z}]+", " "))


def parts(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(PARTS), F.lit(1)))


def headline_mentions(headlines: DataFrame, issuers: DataFrame) -> DataFrame:
    """``(item_id, ticker, filed_ticker, filed_here)``: a row for each item and issuer named in its title.

    The whole name must occur, with neither a letter nor a digit right before or after.
    Case and the kind of white space don't matter.  Blank names are never found.
    """
    items = dedup_items(headlines.select("item_id", F.col("ticker").alias("filed_ticker"), "title"))
    words = items.withColumn("title", plain(F.col("title"))).withColumn("part", F.explode(parts(F.col("title"))))
    names = issuers.select("ticker", plain(F.col("issuer_name")).alias("name"))
    name_parts = names.withColumn("part", F.explode(parts(F.col("name"))))
    wanted, _ = broadcast_if_small(name_parts.select("part").distinct())
    titles = words.join(wanted, "part", "left_semi").groupBy("part").count()
    rarest = (name_parts.join(titles, "part").groupBy("ticker", "name")
              .agg(F.min_by("part", F.struct("count", "part")).alias("part")))
    quoted = F.regexp_replace("name", r"([^\p{L}\p{Nd} ])", r"\\$1")
    whole = F.concat(F.lit(f"(?<!{LETTER})"), quoted, F.lit(f"(?!{LETTER})"))
    index, _ = broadcast_if_small(rarest.select("ticker", "name", "part", whole.alias("whole")))
    return (words.join(index, "part").where(F.col("title").contains(F.col("name")) & F.regexp_like("title", F.col("whole")))
            .select("item_id", "ticker", "filed_ticker", F.col("filed_ticker").eqNullSafe(F.col("ticker")).alias("filed_here")))
