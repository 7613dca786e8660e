"""Structured Streaming jobs that keep the published tables current.

Each job reads a folder where new Parquet files land, processes them in
micro-batches and records its progress in a checkpoint folder, so a stopped
job resumes where it left off.  By default a job drains what has landed and
stops; any Structured Streaming trigger can be passed instead.  A micro-batch
takes all files that have landed since the last one, as each has a fixed cost and
may touch the whole table; ``files_per_batch`` bounds it.  Table updates are idempotent merges (see
``tables``), and the score series uses the file sink's own commit log, so a
micro-batch replayed after a failure is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import nan_to_null, utc_day
from ..operators.news import NEGATIVE_CUT, exact_sum
from ..operators.scoring import Model, score_rows
from ..schemas import FEATURE_TABLE, HEADLINES, NEWS_DAILY, QUOTES, SCORES
from .tables import BucketedTable, replace_with_new
from .upsert import PriceTable

# Default trigger: process what has landed, then stop.  Pass for instance
# ``{"processingTime": "1 minute"}`` to keep a job running.
DRAIN = {"availableNow": True}

STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def quote_upsert_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        files_per_batch: int | None = None, trigger: dict | None = None, buckets: int = 1) -> StreamingQuery:
    """Upsert each micro-batch of landed quotes into the prices table.
    Late rows still update their session; an older version never overwrites
    a newer one.  Runs until the landed files are processed."""
    table = PriceTable(spark, table_path, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    stream = _source(spark, landing, QUOTES, files_per_batch)
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DRAIN)).start())


def news_daily_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      files_per_batch: int | None = None, state_partitions: int | None = None,
                      trigger: dict | None = None, buckets: int = 1) -> StreamingQuery:
    """Maintain the per-issuer daily sentiment aggregates from landed headlines.

    Item ids seen in earlier batches are kept in the state store, so a
    re-delivered item never counts twice; the running aggregates per
    ``(ticker, day)`` are also kept in state, and every updated day is written
    over its row of the table (a replace, so replaying a batch is harmless).

    ``state_partitions`` fixes the number of state partitions when the
    checkpoint is first created (default: the session's shuffle partitions);
    size it to the expected state, since every micro-batch visits them all.
    """
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    table = BucketedTable(spark, table_path, NEWS_DAILY, ["ticker", "date"], buckets)
    stream = _source(spark, landing, HEADLINES, files_per_batch)
    items = stream.where(F.col("published_utc").isNotNull()).dropDuplicates(["item_id"])
    s = nan_to_null("sentiment")
    daily = (items.groupBy("ticker", utc_day("published_utc").alias("date"))
             .agg(F.count(F.lit(1)).alias("items"), exact_sum(s).alias("_sum"),
                  F.count(s).alias("news_sent_count"), F.sum(F.when(s < NEGATIVE_CUT, 1).otherwise(0)).alias("_neg")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "ticker", "date", "items",
            (F.col("_sum").cast("double") / F.col("news_sent_count")).alias("news_sent_mean"),
            "news_sent_count", (F.col("_neg") / F.col("items")).alias("news_sent_neg_rate"))
        table.merge(rows, replace_with_new(["ticker", "date"]))

    writer = (daily.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)))
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()  # the running query keeps its own copy of the settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def score_stream(spark: SparkSession, landing: str, model: Model, scores_path: str, checkpoint: str,
                 files_per_batch: int | None = None, trigger: dict | None = None, groups: int = 32) -> StreamingQuery:
    """Score landed feature rows with a fixed model and append them to the
    per-issuer score table.  An issuer's whole series is in one of ``groups`` folders
    (``issuer_group``), and a micro-batch adds one file to each, however many issuers
    there are.  The file sink commits each micro-batch once, so a restart never writes
    a row twice."""
    stream = _source(spark, landing, FEATURE_TABLE, files_per_batch)
    scored = score_rows(stream, model).select(*SCORES.fieldNames(), F.pmod(F.xxhash64("ticker"), F.lit(groups)).alias("issuer_group"))
    return (scored.repartition(groups, "issuer_group").writeStream.format("parquet").partitionBy("issuer_group")
            .option("checkpointLocation", checkpoint).option("path", scores_path)
            .trigger(**(trigger or DRAIN)).start())
