"""Exact deduplication as a stream with disk-backed keyed state.

The state holds one entry per distinct text, without expiry: its digest, the
document that stays and the file that document is in, and the number of copies
seen.  Texts themselves never enter the state.  Documents that hit a known
digest are compared byte for byte with the document that stays.

Everything here is DataFrame code: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuerscope.llm.common import keyed_text, read_table, saved, with_row_keys
from issuerscope.session import run_folder

#: State on the executors' disks, taking only the space it needs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold session settings for the length of a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, digest, locator)``: SHA-256 of each text and the file it lies in."""
    texts = keyed_text(docs, id_col, text_col)
    return texts.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
                        F.input_file_name().alias("locator"))


def follow_digests(spark: SparkSession, landing: str, state: str, updates: str) -> None:
    """Take in digest files that have arrived in ``landing`` since the last call.

    ``state`` is the stream's checkpoint folder; a restarted stream goes on from
    there.  Each micro-batch writes the changed entries to a folder of its own
    below ``updates``, so that a repeated batch replaces its own output.
    """
    arriving = spark.readStream.schema("doc_id long, digest binary, locator string").parquet(landing)
    entries = arriving.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.withColumn("taken", F.lit(number)).write.mode("overwrite").parquet(f"{updates}/batch={number}")

    with settings(spark, STATE_SETTINGS):
        query = (entries.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()


def latest_entries(spark: SparkSession, updates: str) -> DataFrame:
    """The current state entries: of each digest the last written update."""
    written = spark.read.schema("digest binary, keep struct<doc_id: long, locator: string>, group_size long, taken long") \
        .option("recursiveFileLookup", "true").parquet(updates)
    last = written.groupBy("digest").agg(F.max(F.struct("taken", "keep", "group_size")).alias("last"))
    return last.select("digest", F.col("last.keep.doc_id").alias("keep_id"), "last.group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find equal texts: ``(doc_id, keep_id, group_size, kept, digest)``, one row per row of ``docs``.

    Of equal texts one row with the largest id stays.  Null counts as the empty
    text.  Rows with a null or repeated id are judged each on its own.  A text that shares a
    digest but not its bytes with the one that stays would stay as well, as a
    group of its own.  An empty table gives no rows.
    """
    rows = with_row_keys(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    found = duplicate_rows(rows)
    ids = rows.select("row_key", "doc_id")
    if ids.where("NOT row_key <=> doc_id").isEmpty():
        return found
    kept = ids.select(F.col("row_key").alias("keep_id"), F.col("doc_id").alias("kept_doc"))
    return (found.withColumnRenamed("doc_id", "row_key").join(ids, "row_key").join(kept, "keep_id")
            .select("doc_id", F.col("kept_doc").alias("keep_id"), "group_size", "kept", "digest"))


def duplicate_rows(rows: DataFrame, id_col: str = "row_key", text_col: str = "text") -> DataFrame:
    """``exact_duplicates`` for ids that are neither null nor repeated."""
    spark = rows.sparkSession
    root = run_folder(spark, "exact-dedup")
    landing, updates = f"{root}/digests", f"{root}/updates"
    text_digests(rows, id_col, text_col).write.parquet(landing)
    digests = spark.read.schema("doc_id long, digest binary, locator string").parquet(landing).drop("locator")
    if digests.isEmpty():
        return digests.selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest")
    follow_digests(spark, landing, f"{root}/state", updates)
    groups = saved(digests.join(latest_entries(spark, updates), "digest"), "exact-groups")

    hits = groups.where("doc_id <> keep_id")
    texts = keyed_text(rows, id_col, text_col)
    stays = texts.join(groups.where("doc_id = keep_id AND group_size > 1").select("doc_id"), "doc_id", "left_semi")
    stays = stays.select(F.col("doc_id").alias("keep_id"), F.col("text").alias("keep_text"))
    compared = (texts.join(hits, "doc_id").join(stays, "keep_id")
                .select("doc_id", "keep_id", "group_size", (F.col("text") == F.col("keep_text")).alias("same"), "digest"))
    compared = compared.select(
        "doc_id", F.when(F.col("same"), F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.when(F.col("same"), F.col("group_size")).otherwise(F.lit(1)).cast("long").alias("group_size"),
        (~F.col("same")).alias("kept"), "digest")
    return groups.where("doc_id = keep_id").select("doc_id", "keep_id", "group_size", F.lit(True).alias("kept"), "digest") \
        .unionByName(compared)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text and the text's SHA-256."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
