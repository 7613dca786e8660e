"""Probabilities of texts from context-tree weighting over their bytes.

A text is read as words with one space after each and an end mark.  Each byte is
eight yes-or-no decisions, and each decision is estimated after every context from
none to the five bytes before, by Krichevsky-Trofimov counts.  A context's weight
against the longer ones below it follows from how well both explain the learned
texts, as if all trees of contexts were tried at once.  Contexts that were never
seen leave the estimate to the longest one that was.

Everything gathered from the corpus is a table of items: words, and windows of a
byte with its context.  Both grow with the corpus and are never broadcast.  Texts
are scored in blocks, which look up each of their items once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import read_table, saved, text_or_empty, words_of

#: ASCII letters in lower case, all ASCII white space as a space.
WORD_BYTES = bytes(32 if 9 <= b <= 13 else b for b in range(128)).lower() + bytes(range(128, 256))
END = b"\n"
#: Bytes of the longest context, up to 5.
DEPTH = 5
#: Bytes of the texts that share a block, and windows sorted at a time.
BLOCK_BYTES, HELD_WINDOWS = 24_000_000, 500_000
#: Windows are sorted with a tag of so many bits behind them.
TAG_BITS = 15
#: Windows are items of eight bytes that begin with spaces, which words never do.
SPACES = 0x2020202020202020


def tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text and the end mark, piece by piece."""
    words: list = []
    for following in words_of(text, WORD_BYTES):
        if words:
            yield words
        words = following
    yield words + [END]


def read(text: bytes) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The tokens of a text, and each of its bytes as a number made of the ``DEPTH`` bytes before and itself."""
    before = b" " * DEPTH
    for words in tokens(text):
        stream = before + b" ".join(words) + b" "
        codes, window = np.frombuffer(stream, np.uint8), np.zeros(len(stream) - DEPTH, np.int64)
        for i in range(DEPTH + 1):
            window = window << 8 | codes[i:i + len(window)]
        yield words, window
        before = stream[-DEPTH:]


def window_items(windows: np.ndarray) -> pa.Array:
    """Windows as binary items."""
    spaces = SPACES >> 8 * (DEPTH + 1) << 8 * (DEPTH + 1)
    numbers = (windows | spaces).astype(">i8")
    return pa.Array.from_buffers(pa.binary(8), len(numbers), [None, pa.py_buffer(numbers.tobytes())]).cast(pa.binary())


class Windows:
    """Tagged windows, handed on sorted in runs of equal ones."""

    def __init__(self) -> None:
        self.parts, self.size = [], 0

    def add(self, windows: np.ndarray, tag: int) -> None:
        self.parts.append(windows << TAG_BITS | tag)
        self.size += len(windows)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window once, where its run starts, and the tags of all windows."""
        tagged = np.sort(np.concatenate(self.parts))
        windows = tagged >> TAG_BITS
        starts = np.flatnonzero(np.diff(windows, prepend=-1))
        self.__init__()
        return windows[starts], starts, tagged & (1 << TAG_BITS) - 1


def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of windows with their numbers as one list, each window once with its sum."""
    windows, numbers = map(np.concatenate, zip(*found))
    order = np.argsort(windows)
    windows = windows[order]
    starts = np.flatnonzero(np.diff(windows, prepend=-1))
    return windows[starts], np.add.reduceat(numbers[order], starts)


def block_items(texts: pa.Table) -> pa.Table:
    """The items of a block's texts, each once, with their number in texts to learn from."""
    words, held, found = Counter(), Windows(), []

    def counted() -> None:
        windows, starts, learned = held.runs()
        found.append((windows, np.add.reduceat(learned, starts)))
        # Merged as they double, so that memory goes by the different windows and not by the length of the texts.
        if sum(len(windows) for windows, _ in found[1:]) > max(HELD_WINDOWS, len(found[0][0])):
            found[:] = [merged(found)]

    for learn, text in zip(texts.column("learn").to_pylist(), texts.column("text")):
        for found_words, windows in read(text.as_py()):
            words.update(found_words if learn else dict.fromkeys(found_words, 0))
            held.add(windows, int(learn))
            if held.size > HELD_WINDOWS:
                counted()
    if held.size:
        counted()
    pa.default_memory_pool().release_unused()  # the worker stays for later tasks
    windows, learned = merged(found)
    items = pa.concat_arrays([pa.array(list(words), pa.binary()), window_items(windows)])
    return pa.table({"block": pa.repeat(texts.column("block")[0], len(items)), "item": items,
                     "learned": np.concatenate([np.fromiter(words.values(), np.int64), learned])})


def stored(df: DataFrame, name: str) -> DataFrame:
    """As ``saved``; the shuffle files go once the table is written, as nothing else reads them."""
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, "false")
    conf.set(cleanup, "true")
    try:
        return saved(df, name)
    finally:
        conf.set(cleanup, before)


def log_gamma(x: Column) -> Column:
    """Stirling's series, after seven steps up, where it is exact to about 1e-12."""
    product, y = x, x + 7
    for step in range(1, 7):
        product = product * (x + step)
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5)))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def log_estimate(zeros: Column, ones: Column) -> Column:
    """Log probability that the estimator gives to all decisions in a context."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def log_mean(a: Column, b: Column) -> Column:
    """Log of the mean of two probabilities given as logs."""
    return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b))) - math.log(2)


def decisions(found: DataFrame) -> DataFrame:
    """Eight rows for each window ``number``: ``context``, ``node`` (the bits decided before, after a 1) and ``bit``."""
    rows = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("place"))
    return rows.select(*found.columns, F.shiftright("number", 8).alias("context"),
                       F.expr("CAST(shiftright(number & 255 | 256, 8 - place) AS INT)").alias("node"),
                       F.expr("CAST(shiftright(number, 7 - place) & 1 AS INT)").alias("bit"))


def shorter(depth: int) -> Column:
    """The context without all but its last ``depth`` bytes."""
    return F.col("context").bitwiseAND((1 << 8 * depth) - 1)


def decision_probabilities(found: DataFrame) -> DataFrame:
    """``(context, node, one)`` for the longest contexts: the probability that the decision is a 1.

    ``found`` has every window with its number of times in the learned texts, 0 included."""
    ones = F.sum(F.col("learned") * F.col("bit"))
    level = decisions(found).groupBy("context", "node").agg(
        (F.sum("learned") - ones).alias("zeros"), ones.alias("ones"), F.lit(None).cast("double").alias("below"))
    levels = []
    for depth in range(DEPTH, -1, -1):
        level = stored(level, f"contexts-{depth}").withColumn("estimate", log_estimate(F.col("zeros"), F.col("ones")))
        levels.append(level)
        whole = F.when(F.col("below").isNull(), F.col("estimate")).otherwise(log_mean(F.col("estimate"), F.col("below")))
        level = level.withColumn("whole", whole).groupBy(shorter(depth - 1).alias("context") if depth else "context", "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("whole").alias("below"))
    mixed = None
    for depth, level in enumerate(reversed(levels)):
        if mixed is None:
            level = level.withColumns({"sum": F.lit(0.0), "rest": F.lit(1.0), "before": F.lit(0.5)})
        else:
            above = mixed.select(F.col("context").alias("suffix"), "node", "sum", "rest", F.col("one").alias("before"))
            level = level.withColumn("suffix", shorter(depth - 1)).join(above, ["suffix", "node"])
        seen = F.col("zeros") + F.col("ones")
        here = (F.col("ones") + 0.5) / (seen + 1)
        share = 1 / (1 + F.exp(F.least(F.col("below") - F.col("estimate"), F.lit(700.0))))
        mixed = level.select(
            "context", "node", (F.col("sum") + F.col("rest") * share * here).alias("sum"), (F.col("rest") * (1 - share)).alias("rest"),
            F.when(seen == 0, F.col("before")).otherwise(F.col("sum") + F.col("rest") * here).alias("one"))
    return mixed.select("context", "node", "one")


def window_probabilities(found: DataFrame) -> DataFrame:
    """``(item, score)``: the log probability, to base 10, of each window's last byte after the others."""
    numbered = found.select(F.conv(F.hex(F.substring("item", 8 - DEPTH, DEPTH + 1)), 16, 10).cast("long").alias("number"), "learned")
    chance = F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one"))
    scores = (decisions(numbered.select("number")).join(decision_probabilities(numbered), ["context", "node"])
              .groupBy("number").agg(F.sum(F.log10(chance)).alias("score")))
    return scores.select(F.unhex(F.lpad(F.hex("number"), 2 * DEPTH + 2, "0")).alias("bytes"), "score").select(
        F.lpad("bytes", 8, F.lit(b" ")).alias("item"), "score")


def score_blocks(known_from: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sum up the values of each text's items; words were learned if theirs is above ``known_from``."""
    def scored(texts: pa.Table, items: pa.Table) -> pa.Table:
        result = score_block(texts, items.select(["item", "value"]), known_from)
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks
        return result
    return scored


def score_block(texts: pa.Table, items: pa.Table, known_from: float) -> pa.Table:
    is_window = pc.equal(pc.binary_slice(items.column("item"), 0, 1), b" ")
    words, windows = items.filter(pc.invert(is_window)), items.filter(is_window)
    place = dict(zip(words.column("item").to_pylist(), range(len(words))))
    base = words.column("value").to_numpy()
    values = np.column_stack([base > known_from, base])
    numbers = np.frombuffer(b"".join(pc.cast(part, pa.binary(8)).buffers()[1] for part in windows.column("item").chunks), ">i8")
    numbers = numbers.astype(np.int64) & (1 << 8 * (DEPTH + 1)) - 1
    order = np.argsort(numbers)
    numbers, scores = numbers[order], windows.column("value").to_numpy()[order]
    sums = np.zeros((len(texts), 4))
    held, first = Windows(), 0

    def summed(rows: np.ndarray) -> None:
        found, starts, tags = held.runs()
        value = np.repeat(scores[np.searchsorted(numbers, found)], np.diff(starts, append=len(tags)))
        rows[:, 3] += np.bincount(tags, value, minlength=len(rows))

    for row, text in enumerate(texts.column("text")):
        for found, places in read(text.as_py()):
            sums[row, :3] += len(found), *values[[place[word] for word in found]].sum(axis=0)
            held.add(places, row - first)
            if held.size > HELD_WINDOWS:
                summed(sums[first:row + 1])
        if not held.size or row - first == (1 << TAG_BITS) - 1:
            if held.size:
                summed(sums[first:row + 1])
            first = row + 1
    if held.size:
        summed(sums[first:])
    return pa.table({"doc_id": texts.column("doc_id"), "learn": texts.column("learn"), "n_tokens": sums[:, 0].astype(np.int64),
                     "n_known": sums[:, 1].astype(np.int64), "base_score": sums[:, 2], "score": sums[:, 3]})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``score`` is the log probability of the text to base 10, learned from the rows
    where ``learn`` is true (null counts as true).  ``base_score`` is that of a model
    that knows only how often each word occurs, 0.5 being added to each count.
    ``n_tokens`` counts the words and the end mark, ``n_known`` those that were
    learned, ``train_tokens`` all that were learned.

    Null and empty texts have an end mark only.  Repeated or null ids are documents
    of their own.  With nothing to learn from, every decision is even.  An empty table
    gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(True)).alias("learn"),
                        text_or_empty(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)))
    found = stored(texts.groupBy("block").applyInArrow(block_items, "block long, item binary, learned long"), "block-items")
    items = stored(found.groupBy("item").agg(F.sum("learned").alias("learned")), "items")
    is_window = F.substring("item", 1, 1) == F.lit(b" ")
    words, windows = items.where(~is_window), items.where(is_window)
    total, distinct = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    whole = total + 0.5 * (distinct + 1)
    values = words.select("item", F.log10((F.col("learned") + 0.5) / whole).alias("value"))
    values = stored(values.union(window_probabilities(windows)), "item-values")
    asked = found.select("block", "item").join(values, "item")
    scored = texts.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        score_blocks(math.log10(1 / whole)), "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by what four fifths of them teach; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
