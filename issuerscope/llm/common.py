"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the stored rows, so a lost executor costs at most the
    tasks it ran, never the steps before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``row_key``, a number of each row's own that sorts as the ids do.

    Ids serve as they are where none is null or repeated.  Other tables are
    sorted and stored once, so that a row keeps its number in every later read.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    if ids.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("row_key", F.col(id_col).cast("long"))
    # The number in file order parts equal ids, so that many of them need not share a task.
    placed = docs.withColumn("row_key", F.monotonically_increasing_id()).orderBy(F.col(id_col).cast("long"), "row_key")
    return saved(placed.withColumn("row_key", F.monotonically_increasing_id()), "numbered-rows")


def keyed_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator works on, a null text being empty."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words_of(text: bytes, letters: bytes, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, in order, as lists from about ``piece`` bytes each.

    ``letters`` has the byte that each of the 256 bytes becomes first; spaces part words.
    """
    text, start = text.translate(letters), 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read where the job starts; tasks get its bytes (a few MB at most)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
