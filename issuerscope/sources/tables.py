"""Scans of the landed tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` (``<base_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


class RawTables:
    """Lazy access to the landed tables of one folder: ``raw.quotes``, ``raw.headlines``...

    Timestamps in the tables are UTC and every day boundary in the jobs is a
    UTC midnight, so the session time zone is set to UTC here as well.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
