"""Ranked search: the documents that match each query text best, in whole numbers.

A query's terms and their weights form a row of a matrix, a document's impacts
(how much each term counts in a text of its length) a column of another.  Both
are cut into dense tiles over the terms that the queries use, and multiplied by
BLAS.  Tiles are narrow enough for every sum to stay below 2^53, where doubles
hold whole numbers exactly; sums over tiles are 64-bit integers.

Documents are read once for their counts of the queries' terms.  Each task keeps
the best of its own documents, so little is shuffled.  Queries are taken in
groups of bounded size, so their number doesn't matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuerscope.llm.common import read_table, saved, text_or_empty, words_of

#: ASCII letters in lower case, digits and all bytes beyond ASCII as they are; every other byte parts terms.
TERM_BYTES = bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))
#: Terms, and documents, of one matrix tile.
TILE_TERMS, TILE_DOCS = 4096, 512
#: Queries, and bytes of their texts, that are searched for at once.
GROUP_ITEMS, GROUP_BYTES = 1024, 4_000_000
#: Every impact is below this.
IMPACT_LIMIT = 10**6
#: Per cent of the length normalisation in a document's share of it.
LENGTH_PERCENT = 75
LAST_ID = 2**63 - 1


def count_terms(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``(doc_id, text)``, the number of terms and the counts of those in ``vocabulary``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, numbers, counts = [], [0], [], []
            for text in batch.column("text"):
                found, n_terms = Counter(), 0
                for words in words_of(text.as_py(), TERM_BYTES):
                    n_terms += len(words)
                    found.update(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(n_terms)
                numbers.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(numbers))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32())),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts, pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"])
    return counted


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """``weights @ impacts`` as 64-bit integers; both hold whole numbers from 0 on as doubles."""
    if weights.sum(axis=1).max(initial=0) * IMPACT_LIMIT < 2**53:
        return (weights @ impacts).astype(np.int64)
    if weights.shape[1] == 1:
        return weights.astype(np.int64) * impacts.astype(np.int64)
    half = weights.shape[1] // 2
    return exact_product(weights[:, :half], impacts[:half]) + exact_product(weights[:, half:], impacts[half:])


def best_rows(items: np.ndarray, scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Of each item, the ``k`` rows with the highest score, equal ones by least document."""
    order = np.lexsort((docs, -scores, items))
    items, scores, docs = items[order], scores[order], docs[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    return items[place < k], scores[place < k], docs[place < k]


def rank_documents(weights: list[tuple[np.ndarray, ...]], n_items: int, n_docs: int, all_terms: int,
                   k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For counted documents, the ``k`` best ones of this task for every item.

    ``weights`` has, for each tile of the vocabulary, the items, terms and weights of its non-zero cells."""
    def scored(batch: pa.RecordBatch) -> np.ndarray:
        column = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
        length = batch.column("n_terms").to_numpy()
        doc = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
        term, count = column("terms"), column("counts")
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_docs // all_terms
        impact = 1_000_000_000 * count // (1000 * count + 8 * norm[doc])
        scores = np.zeros((n_items, len(batch)), np.int64)
        for tile, (rows, columns, values) in enumerate(weights):
            here = term // TILE_TERMS == tile
            width = columns.max(initial=0) + 1
            left, right = np.zeros((n_items, width)), np.zeros((width, len(batch)))
            left[rows, columns] = values
            right[term[here] % TILE_TERMS, doc[here]] = impact[here]
            scores += exact_product(left, right)
        return scores

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(n_items, np.int64)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                scores = scored(part)
                # Scores equal to the last of the best stay in, as a smaller id may win.
                item, doc = np.nonzero(scores >= least[:, None])
                found = item, scores[item, doc], part.column("doc_id").to_numpy()[doc]
                best = best_rows(*map(np.concatenate, zip(best, found)), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == k)
                last = np.searchsorted(best[0], full, "right") - 1
                least[full] = best[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["item", "score", "doc_id"])
    return ranked


def groups(items: DataFrame) -> Iterator[list[tuple]]:
    """The queries as lists of ``(item_id, terms with their repeats)`` of bounded size."""
    group, size = [], 0
    for item_id, text in items.toLocalIterator():
        if group and (len(group) == GROUP_ITEMS or size + len(text) > GROUP_BYTES):
            yield group
            group, size = [], 0
        group.append((item_id, sum(map(Counter, words_of(bytes(text), TERM_BYTES)), Counter())))
        size += len(text)
    if group:
        yield group


def search_group(texts: DataFrame, group: list[tuple], k: int) -> DataFrame:
    """``(item, score, doc_id)``: the best documents of each task, ``item`` being the place in ``group``."""
    words = sorted(set().union(*(found for _, found in group)))
    number = {word: i for i, word in enumerate(words)}
    counted = saved(texts.mapInArrow(count_terms(number), "doc_id long, n_terms long, terms array<int>, counts array<long>"),
                    "term-counts")
    n_docs, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(words))]
    tiles = [([], [], []) for _ in range(0, len(words), TILE_TERMS)]
    for item, (_, found) in enumerate(group):
        for word, times in found.items():
            tile = tiles[number[word] // TILE_TERMS]
            for cells, value in zip(tile, (item, number[word] % TILE_TERMS, times * weight[number[word]])):
                cells.append(value)
    rank = rank_documents([tuple(map(np.array, tile)) for tile in tiles], len(group), n_docs, max(all_terms, 1), k)
    return counted.where("size(terms) > 0").mapInArrow(rank, "item long, score long, doc_id long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: of each item, the ``k`` documents with the highest score above 0.

    Equal scores go by ascending document id.  Null texts have no terms.  Every
    row of ``docs`` is a document of its own, repeated ids or not; one without an
    id comes last among equals.  Equal rows of ``items`` count once, and an id
    with several texts has a ranking for each.  Empty tables give no rows.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                        text_or_empty(text_col).cast("binary").alias("text"))
    queries = saved(items.select(F.col(item_col).alias("item_id"), text_or_empty(item_text_col).cast("binary").alias("text"))
                    .distinct(), "queries")
    id_type = queries.schema["item_id"].dataType.simpleString()
    results = []
    for group in groups(queries):
        found = search_group(texts, group, k).withColumn("part", F.spark_partition_id() % 64)
        # Many tasks may each have a full list, so lists are merged in two steps.
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(group)],
                                                  f"item long, item_id {id_type}")
        results.append(found.join(F.broadcast(names), "item").select(
            "item_id", F.col("rank").cast("int").alias("rank"),
            F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score"))
    empty = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results) if results else empty


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to find leaked ones."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
