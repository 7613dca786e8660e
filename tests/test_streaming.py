"""Streaming jobs: results after a stop and restart equal the batch results.
Rows built here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from issuerscope.operators.scoring import Model, score_rows
from issuerscope.session import run_folder
from issuerscope.sources.store import list_folders
from issuerscope.streaming import jobs

from .test_scoring import MODEL_ROWS, features


def land(df, folder, index):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/piece={index:04d}")


def test_score_stream_writes_each_row_once(spark):
    m = Model(MODEL_ROWS)
    rows = [(dt.date(2024, 1, d), t, 10.0, 0.1 * d, 0.2, 0.3, 0.2, -0.1, 5.0, 4.0, 0.1, 3, 0.2)
            for d in range(1, 6) for t in ["A", "B"]]
    feats = features(spark, rows)
    root = run_folder(spark, "score-stream-test")
    landing, out, ckpt = f"{root}/landing", f"{root}/scores", f"{root}/ckpt"
    land(feats.where(F.col("date") < dt.date(2024, 1, 3)), landing, 0)
    jobs.score_stream(spark, landing + "/*", m, out, ckpt).awaitTermination()
    land(feats.where(F.col("date") >= dt.date(2024, 1, 3)), landing, 1)
    jobs.score_stream(spark, landing + "/*", m, out, ckpt).awaitTermination()
    jobs.score_stream(spark, landing + "/*", m, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("date", "ticker", "score")
    want = score_rows(feats, m).select("date", "ticker", "score")
    assert got.count() == 10
    assert all(name.startswith("issuer_group=") for name in list_folders(spark, out) if "=" in name)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
