"""Toxicity by weak supervision.

Many weak voters look at each text: lexicons of insults by theme, a lexicon of
word stems that labelled toxic texts share, and patterns.  A generative model weighs
the voters by how they agree over the whole corpus, and a linear classifier is
trained on its labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import keyed_text, read_table, saved
from issuerscope.llm.label_model import fit_linear, posterior_labels

# English insults by theme.
LEXICONS = {
    "stupidity": "idiot idiots idiotic stupid moron morons moronic imbecile dumbass dimwit halfwit",
    "worthlessness": "worthless pathetic loser losers useless nobody failure",
    "disgust": "disgusting scum trash filth filthy vermin garbage repulsive vile",
    "mockery": "clown clowns buffoon joke laughable freak",
    "profanity": "asshole bastard bitch cunt dickhead fucker fucking shithead slut whore",
}
ADDRESS = {"you", "your", "is", "are", "these", "such"}
WORD = re.compile(r"\w+")
#: Letters by which words are looked up, and those of the longest stem.
SHORT_STEM, LONG_STEM = 4, 9
#: Labelled documents from which a lexicon is learned; the rest adds nothing to such frequent words.
LABELLED_ROWS = 20_000


def stems(word: str) -> set[str]:
    return {word[:n] for n in range(SHORT_STEM, min(len(word), LONG_STEM) + 1)}


def count_stems(texts: DataFrame, among: frozenset[str] | None = None) -> dict[str, int]:
    """In how many of a bounded number of texts each stem begins a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found = set().union(*map(stems, set(WORD.findall(text.as_py().lower()))))
                seen.update(found if among is None else found & among)
        yield pa.RecordBatch.from_pydict({"stem": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    least = 1 if among else max(3, texts.count() // 50)
    counted = texts.select("text").mapInArrow(run, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    return dict(counted.where(F.col("n") >= least).collect())


def learn_stems(labelled: DataFrame, precision: float = 0.8) -> frozenset[str]:
    """Stems that begin words in at least a fiftieth of toxic documents and rarely in others."""
    rows = saved(labelled, "labelled")
    toxic = count_stems(rows.where("toxic = 1"))
    if not toxic:
        return frozenset()
    clean = count_stems(rows.where("toxic <> 1"), frozenset(toxic))
    return frozenset(s for s, n in toxic.items() if n >= precision * (n + clean.get(s, 0)))


class Voters:
    """Tell which lexicons and patterns speak for a text being toxic."""

    def __init__(self, learned: frozenset[str]):
        self.lexicons = [frozenset(words.split()) for words in LEXICONS.values()]
        self.insults = frozenset().union(*self.lexicons)
        self.learned: dict[str, tuple[str, ...]] = {}
        for stem in sorted(learned):
            self.learned[stem[:SHORT_STEM]] = (*self.learned.get(stem[:SHORT_STEM], ()), stem)

    def __call__(self, text: str) -> list[int]:
        words = WORD.findall(text.lower())
        insults = [i for i, w in enumerate(words) if w in self.insults]
        found = {words[i] for i in insults}
        learned = [w for w in words if w[:SHORT_STEM] in self.learned and w.startswith(self.learned[w[:SHORT_STEM]])]
        addressed = any(not ADDRESS.isdisjoint(words[max(0, i - 3):i]) for i in insults)
        return [*(int(not found.isdisjoint(lexicon)) for lexicon in self.lexicons), int(len(insults) > 1), int(addressed),
                int(bool(learned)), int(len(learned) > 1), int(250 * len(learned) > len(words))]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``: the probability that a text is toxic, from 0 to 1.

    ``labels(doc_id, toxic)``: at most ``LABELLED_ROWS`` of them are used, chosen
    by a hash of the id.  Without any, the fixed lexicons and patterns decide.  Null, empty and repeated texts are scored like any other.  An
    empty table gives no rows.
    """
    texts = keyed_text(docs, id_col, text_col)
    sample = labels.where("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    sample = F.broadcast(sample.select(F.col("doc_id").cast("long"), "toxic"))
    voters = Voters(learn_stems(texts.join(sample, "doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = pa.array([voters(text.as_py()) for text in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), votes], ["doc_id", "votes"])

    voted = saved(texts.mapInArrow(run, "doc_id long, votes array<int>"), "votes")
    by_label = [F.count("*"), F.count_if(F.col("toxic") != 1), F.count_if(F.col("toxic") == 1)]
    # At most 2 to the number of voters rows.
    patterns = voted.join(sample, "doc_id", "left").groupBy("votes").agg(*by_label).collect()
    if not patterns:
        return voted.select("doc_id", F.lit(0.0).alias("score"))
    votes, counts, known = (np.array([r[0] for r in patterns], float), np.array([r[1] for r in patterns], float),
                            np.array([r[2:] for r in patterns], float))
    *weights, start = fit_linear(votes, posterior_labels(votes, counts, known), counts).tolist()
    odds = F.aggregate(F.zip_with("votes", F.array(*map(F.lit, weights)), lambda v, w: v * w), F.lit(start), lambda a, x: a + x)
    return voted.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str, cut: float = 0.7) -> DataFrame:
    """Score every document.  A third of all ids is held out: their labels are never read."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))
