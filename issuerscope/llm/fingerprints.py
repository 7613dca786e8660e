"""Document fingerprints from closed syncmers.

A text's words are hashed, and runs of ``2 * INNER`` words are looked at.  Such
a run is an anchor if the least hash of its inner runs of ``INNER`` words lies at
either edge.  That depends on the run's own words alone, so an edit moves no
anchor elsewhere in the text.  About half of all positions hold an anchor.  The
fingerprint lists them in text order.

Everything here is DataFrame code: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from issuerscope.llm.common import keyed_text, read_table

INNER = 3
SPACE = r"\s\u0085\u00A0\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which part no words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
#: Between words: white space, and inside a run the places before a capital or digit that follows a small letter
#: and after a mark, so that long keys, addresses and codes have parts as well.
BETWEEN = rf"[{SPACE}]+|(?=[A-Z0-9])(?<=[a-z])|(?<=[-,;:./_=+|&])(?=[^{SPACE}])"
#: In texts with unspaced characters also either side of each.
BETWEEN_UNSPACED = rf"{BETWEEN}|(?<=[{UNSPACED}])(?=[^{SPACE}])|(?<=[^{SPACE}])(?=[{UNSPACED}])"


def later(values: Column, steps: int) -> Column:
    return F.slice(values, F.lit(steps + 1), F.greatest(F.size(values) - steps, F.lit(0)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def inner_runs(hashes: Column) -> Column:
    """A hash of the ``INNER`` words from each position on."""
    runs = hashes
    for step in range(1, INNER):
        runs = F.zip_with(runs, later(hashes, step), lambda a, b: F.hash(a, b))
    return runs


def least_at_edge(inner: Column) -> Column:
    """Of each run whose first or last inner run is the least, that least hash."""
    between = later(inner, 1)
    for step in range(2, INNER):
        between = F.zip_with(between, later(inner, step), lambda a, b: F.least(a, b))
    edges = F.zip_with(inner, later(inner, INNER), lambda a, b: F.least(a, b))
    found = F.zip_with(edges, between, lambda edge, least: F.when(F.coalesce(edge <= least, F.lit(True)), edge))
    return F.array_distinct(F.array_compact(found))


def anchors(text: Column) -> Column:
    """The distinct anchors of a text, in order.  How a text is parted into words
    depends on the characters beside each place alone, so an edit stays local.
    Every text starts with a few blank words, so that the shortest has anchors."""
    parted = F.when(text.rlike(f"[{UNSPACED}]"), F.split(text, BETWEEN_UNSPACED)).otherwise(F.split(text, BETWEEN))
    words = F.transform(parted, lambda word: F.hash(word))
    return bound(bound(F.concat(F.array_repeat(F.lit(0), 2 * INNER - 1), words), inner_runs), least_at_edge)


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' anchors that both have, from 0 to 1."""
    return bound(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, anchors)`` of every text.

    Null counts as the empty text, which has anchors as well.  Equal texts have
    equal anchors.  An empty table gives no rows.
    """
    return keyed_text(docs, id_col, text_col).select("doc_id", anchors(F.col("text")).alias("anchors"))


def in_order(texts: DataFrame) -> DataFrame:
    """Add ``block``: consecutive ids share one, and blocks hold about equally many rows.

    The ids that part the blocks are found from the rows, not from the range of
    ids, so that single far ids do not matter.  Only those come to the driver.
    """
    pieces = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / pieces for i in range(1, pieces)]
    found = sorted({*(texts.agg(F.percentile_approx("doc_id", shares, 20 * pieces)).first()[0] or [])})
    if not found:
        return texts.withColumn("block", F.lit(0))
    edges = F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")
    # A binary search for the number of edges below the id.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(found).bit_length()))])
    return texts.withColumn("block", F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(edges, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)))


def with_next(texts: DataFrame) -> DataFrame:
    """Add ``anchors``, and the text and anchors of the next larger id as ``next``; the first row follows the last.

    Rows with equal ids, null ones included, go by text; each has the one after it as its next.  Rows cross
    the network once, by block.  Only the first text of each block is looked up on its own, for the last row
    of the block before.
    """
    dealt = in_order(texts)
    firsts = dealt.groupBy("block").agg(F.min_by("text", F.struct("doc_id", "text")).alias("text"))
    order = Window.orderBy("block")  # a row per block, not per document
    after = firsts.select("text", F.coalesce(F.lag("block").over(order), F.max("block").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("block"))
    after = after.select("block", F.struct("text", anchors(F.col("text")).alias("anchors")).alias("after"))
    rows = dealt.withColumn("anchors", anchors(F.col("text")))
    within = F.lead(F.struct("text", "anchors")).over(Window.partitionBy("block").orderBy("doc_id", "text"))
    return rows.withColumn("next", within).join(after, "block").withColumn("next", F.coalesce("next", "after")).drop("after", "block")


def edit_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half is another text's.

    The second half of each text (rounded down) gives way to the beginning of
    the next document.  Comparing the two fingerprints, and the next
    document's, shows how well they tell an edited text from a different one.
    """
    texts = keyed_text(read_table(spark, folder, "documents"), "doc_id", "text")
    pairs = with_next(texts).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.expr("CAST(n_chars DIV 2 AS INT)")
    kept = F.left("text", F.col("n_chars").cast("int") - half)
    pairs = pairs.withColumn("edited", F.concat(kept, F.left("next.text", half)))
    pairs = pairs.withColumn("edited_anchors", anchors(F.col("edited")))
    listed = lambda name: F.concat_ws(" ", F.col(name).cast("array<string>"))
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        listed("anchors").alias("fingerprint"), listed("edited_anchors").alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"), likeness(F.col("anchors"), F.col("next.anchors")).alias("near_next"))
