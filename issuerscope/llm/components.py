"""Connected components of a table of links, by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuerscope.llm.common import saved


def toward_least(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Hang each node's neighbours on the least node among them and itself:
    the greater neighbours if ``all_neighbours``, else the lesser ones."""
    if all_neighbours:
        links = links.union(links.select("b", "a")).toDF("a", "b")
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = links.join(least, "a")
    if all_neighbours:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the least node it reaches.

    Alternates between hanging greater and lesser neighbours on the least one
    until every node hangs on its component's least node, which takes a few
    rounds.  Each round is stored, so the plan stays short and a lost executor
    costs no earlier round.  Loops, repeated links and nulls are ignored.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = saved(toward_least(toward_least(links, True).distinct(), False).distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
