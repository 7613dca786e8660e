"""Language identification by fusing text, markup, address and host evidence.

The languages' character trigrams are counted on labelled documents.  For every
page the posterior combines four parts: how likely its text is in a language,
how often pages in that language declare what this one does, how often they lie
under its address suffix, and the share of languages on its host.  Shares of
rarely seen hosts lean on their domain's, and those on the share overall.

One more class stands for every other language and for random letters.  Its text
is one that the learned languages together explain worse than an even spread of
trigrams does.  A text that mixes learned languages is none of these.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import read_table, saved, text_or_empty

BUCKETS = 1 << 14
#: Trigrams that a text counts as at most: neighbouring ones are not independent.
EVIDENCE = 60
#: Pages' worth of weight that a host's share gets from its domain, and a domain's from all.
LEAN = 5.0
UNKNOWN = "und"
#: What says nothing about the language: signs, and words with digits, such as keys.
NO_WORDS = re.compile(r"(?:\b[^\W\d_]*+\d\w*+|[\W\d_])+")


def trigrams(text: str) -> np.ndarray:
    """Buckets of the trigrams of a text's words; none if it has no words."""
    words = NO_WORDS.sub(" ", text.lower()).strip()
    codes = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - 14)


def learn_trigrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled(text, lang)`` and the log-probability of each trigram bucket in each.

    The last column tells how much better a background explains the bucket than
    the languages together: half of it is their mean, half an even spread.
    Buckets not seen in a language share the weight of as many counts as it has
    buckets seen.
    Counts are summed by task, then by key; what reaches the driver is at most
    ``BUCKETS`` numbers per language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[lang] += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
        for lang, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": row[used]})

    parts = labelled.select(text_or_empty("text").alias("text"), F.col("lang").cast("string").alias("lang"))
    counted = parts.where(~F.col("lang").isin("", UNKNOWN)).mapInArrow(run, "lang string, bucket long, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in rows})
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    table = np.zeros((BUCKETS, len(languages)))
    for lang, bucket, n in rows:
        table[bucket, languages.index(lang)] += n
    seen = (table > 0).sum(axis=0)
    table = (table + seen / BUCKETS) / (table.sum(axis=0) + seen)
    together = table.mean(axis=1)
    background = (together + 1 / BUCKETS) / 2
    return languages, np.log(np.column_stack([table, background / together])).astype(np.float32)


def page_evidence(pages: DataFrame) -> DataFrame:
    """``(doc_id, text, declared, host, domain, suffix)`` of web pages."""
    html = text_or_empty("html")
    host = F.lower(F.regexp_extract(text_or_empty("url"), r"(?i)^[a-z]+://([^/:?#]+)", 1))
    return pages.select(
        F.col("page_id").cast("long").alias("doc_id"),
        F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*\blang=[\"']?([a-z]{2,3})\b", 1)).alias("declared"),
        host.alias("host"), F.regexp_extract(host, r"([^.]+\.)?[^.]+$", 0).alias("domain"),
        F.regexp_extract(host, r"[^.]+$", 0).alias("suffix"))


def identify(evidence: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``(doc_id, language, confidence, text_language)`` for ``evidence`` as ``page_evidence`` gives it.

    ``confidence`` is the posterior probability of ``language``;
    ``text_language`` is what the text alone suggests.  Null and empty evidence
    says nothing for or against a language.  Texts without a letter and those in
    none of the ``languages`` are ``und`` with confidence 0.  Repeated rows are judged each on its own.
    Without any ``languages`` to compare, texts with letters are ``und`` with a
    null confidence.  An empty table gives no rows.
    """
    if not languages:
        return evidence.select("doc_id", F.lit(UNKNOWN).alias("language"),
                               F.when(~text_or_empty("text").rlike(r"\p{L}"), 0.0).alias("confidence"),
                               F.lit(UNKNOWN).alias("text_language"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, best = [], []
            for text in batch.column("text").to_pylist():
                if any(map(str.isalpha, text)):
                    found = trigrams(unescape(text))
                    score = table[found].sum(axis=0, dtype=np.float64) * min(1, EVIDENCE / max(len(found), 1))
                    score[-1] += score[:-1].max()
                    scores.append(score - score.max())
                    best.append(int(score.argmax()))
                else:
                    scores.append(None)
                    best.append(None)
            kept = batch.select(["doc_id", "declared", "host", "domain", "suffix"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores, pa.list_(pa.float64())), pa.array(best, pa.int32())],
                                             [*kept.schema.names, "scores", "best"])

    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("declared", "host", "domain", "suffix")]
    schema = "doc_id long, declared string, host string, domain string, suffix string, scores array<double>, best int"
    judged = saved(evidence.select("doc_id", text_or_empty("text").alias("text"), *keys).mapInArrow(run, schema), "languages")

    classes = [*languages, UNKNOWN]
    size = len(classes)
    per_language = F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(size)])
    overall = [n + 1.0 for n in judged.agg(per_language).first()[0]]
    share = F.array(*[F.lit(n / sum(overall)) for n in overall])

    def lean(counts: str, prior: Column) -> Column:
        total = F.aggregate(counts, F.lit(LEAN), lambda a, n: a + n)
        return F.zip_with(counts, prior, lambda n, p: (n + LEAN * p) / total)

    def rate(counts: str) -> Column:
        """Log of how often each language comes with this value."""
        smooth = F.array(*[F.lit(n + 1.0) for n in overall])
        return F.zip_with(counts, smooth, lambda n, of: F.log((n + 0.5) / of))

    domains = judged.groupBy("domain").agg(per_language.alias("n_domain")).withColumn("domain_share", lean("n_domain", share))
    suffixes = judged.groupBy("suffix").agg(per_language.alias("n_suffix")).select("suffix", rate("n_suffix").alias("by_suffix"))
    hosts = (judged.groupBy("host", "domain", "suffix").agg(per_language.alias("n_host")).join(domains, "domain").join(suffixes, "suffix")
             .select("host", F.zip_with(lean("n_host", F.col("domain_share")), "by_suffix",
                                        lambda p, s: F.log(p) + s).alias("by_host"), "domain", "suffix"))
    # A declaration is a code of two or three letters, which bounds this table.
    codes = judged.where(F.col("declared").rlike("^[a-z]{2,3}$")).groupBy("declared").agg(per_language.alias("n"))
    codes = codes.select("declared", rate("n").alias("by_declared"))
    none = F.array(*[F.lit(0.0)] * size)
    add = lambda a, b: F.zip_with(a, F.coalesce(b, none), lambda x, y: x + y)
    fused = (judged.join(hosts, ["host", "domain", "suffix"], "left").join(F.broadcast(codes), "declared", "left")
             .withColumn("fused", add(add("scores", F.col("by_host")), F.col("by_declared"))))
    top = F.array_max("fused")
    named, lettered = F.array(*map(F.lit, classes)), F.col("best").isNotNull()
    position = F.array_position("fused", top).cast("int")
    return fused.select(
        "doc_id",
        F.when(lettered, F.element_at(named, position)).otherwise(UNKNOWN).alias("language"),
        F.when(lettered & (position < size), 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - top))).otherwise(0.0).alias("confidence"),
        F.when(lettered, F.element_at(named, F.col("best") + 1)).otherwise(UNKNOWN).alias("text_language"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with trigrams learned from all labelled documents."""
    found = identify(page_evidence(read_table(spark, folder, "pages")), *learn_trigrams(read_table(spark, folder, "documents")))
    return found.withColumnRenamed("doc_id", "page_id")


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of documents: ``lang`` is what they declare, ``source`` where they come from."""
    source = F.col("source").cast("string")
    evidence = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lower("lang").alias("declared"),
        source.alias("host"), source.alias("domain"), F.lit("").alias("suffix"))
    return identify(evidence, *learn_trigrams(docs))
