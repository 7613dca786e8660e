"""Near-duplicate documents by circulant MinHash, with exact confirmation.

Two permutations make a whole signature: the first scatters a document's
shingles, the second, shifted by one place for each coordinate, ranks them.
Documents that agree on a band of coordinates fall into one candidate group.
Within a group, the sizes of all intersections follow from one product of the
documents' shingle matrix, so links are decided on full sets.

Documents with equal shingle sets are taken as one from the start.  Pairs are
never listed: a block of a group returns each document's root there, and the
roots of all blocks are joined to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import keyed_text, read_table, saved
from issuerscope.llm.components import connected_components

#: At a similarity of 0.8, a pair shares none of 32 bands of 6 coordinates once in 17,000 cases.
BANDS, ROWS = 32, 6
SHINGLE_SPACE = 1 << 20
#: Most documents and shingles of a candidate group that are compared at once with as many others.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1 << 20


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z lower-cased.
    A shorter text is one run; a text without words has none."""
    tokens = text.encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    runs = max(1, len(codes) - words + 1)
    hashes = np.full(runs, min(len(codes), words), np.uint64)
    for step in range(min(len(codes), words)):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[step:step + runs]
    return np.unique(hashes ^ (hashes >> np.uint64(31)))


@lru_cache(maxsize=1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for each place the ranks it has under all shifts of the other."""
    random = np.random.default_rng(1)
    scatter = random.permutation(SHINGLE_SPACE).astype(np.uint32)
    ranks = random.permutation(SHINGLE_SPACE).astype(np.uint32)
    around = np.concatenate([ranks, ranks[:BANDS * ROWS - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(hashes: np.ndarray) -> np.ndarray:
    scatter, shifted = permutations()
    places = scatter[(hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64)]
    least = np.full(BANDS * ROWS, SHINGLE_SPACE, np.uint32)
    for start in range(0, len(places), 1024):
        np.minimum(least, shifted[places[start:start + 1024]].min(axis=0), out=least)
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """A key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def sketches(texts: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, bands)``; a text without words has no digest and no bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(1):
                hashes = shingles(text.as_py(), words)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                keys.append(bands(signature(hashes)) if len(hashes) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The least position that each set reaches by links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (first, first + 4096)))
        matrix = np.zeros((len(sets), 4096), np.float32)
        matrix[owner[part], column[part] - first] = 1
        common += matrix @ matrix.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def confirmed_links(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the documents of each candidate group as their full sets do.

    ``groups(doc_id, n_shingles, component)``.  A large group is split into
    blocks, and every two of its blocks meet in a task.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        label = roots([shingles(t.as_py(), words) for t in table.column("text")], percent)
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    sizes = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    met = (groups.join(sizes, "component").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return texts.join(met, "doc_id").groupBy("component", "i", "j").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents: ``(doc_id, n_shingles, component_id, kept)``, one row each.

    Documents whose sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` are linked; ``component_id`` is the least id reachable
    and that document is kept.  Null, empty and blank texts have no shingles and
    are linked with nothing.  A repeated row counts once.  An empty table gives
    no rows.
    """
    texts = keyed_text(docs, id_col, text_col)
    found = saved(sketches(texts, words), "sketches")
    classes = saved(found.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    keyed = classes.select("doc_id", F.explode("bands").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    candidates = connected_components(keyed.join(leaders, "key").select(F.col("doc_id").alias("a"), "b"))
    groups = classes.select("doc_id", "n_shingles").join(candidates.withColumnRenamed("node", "doc_id"), "doc_id")
    components = connected_components(confirmed_links(texts, groups, words, percent))
    components = components.select(F.col("node").alias("first"), F.col("component").alias("root"))
    return (found.select("doc_id", "n_shingles", "digest")
            .join(classes.select("digest", F.col("doc_id").alias("first")), "digest", "left")
            .join(components, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
