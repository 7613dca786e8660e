"""Prepare a corpus for language-model training, from raw documents to packed token windows.

Each stage takes the documents that the one before kept, and its result is
stored before the next begins.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import read_table, saved, tokenizer_file, with_row_keys
from issuerscope.llm.exact_dedup import duplicate_rows
from issuerscope.llm.language import document_languages
from issuerscope.llm.near_dedup import near_duplicates
from issuerscope.llm.packing import pack_documents
from issuerscope.llm.personal_data import find_personal_data, masked

#: Posterior probability that a document's best language must reach.
LEAST_CONFIDENCE = 0.5


def without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``dropped`` lists by ``doc_id``, which is each row's own there."""
    rows = with_row_keys(docs.select("doc_id", F.struct(*docs.columns).alias("document")))
    judged = rows.select(*[F.col("row_key" if c == "doc_id" else f"document.`{c}`").alias(c) for c in docs.columns])
    return rows.join(dropped(judged).select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language, or in none clearly.

    Where no document has a label to learn from, all with letters stay.
    """
    return without(docs, lambda rows: document_languages(rows).where(F.col("confidence") < LEAST_CONFIDENCE))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, lambda rows: duplicate_rows(rows, "doc_id").where("NOT kept"))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return without(docs, lambda rows: near_duplicates(rows).where("NOT kept"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    text = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(masked(F.col("document.text"), F.col("spans")))
    found = find_personal_data(docs, whole_rows=True).select("document.*", text.alias("masked_text"))
    changed = {"text": F.col("masked_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("masked_text").cast(docs.schema["n_chars"].dataType)
    return found.withColumns(changed).select(*docs.columns)


def packed_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token windows of 2048, as pieces of documents with their ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_duplicates),
    ("personal data", masked_personal_data),
    ("packing", packed_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
