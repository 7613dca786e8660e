"""Stage tables on shared storage, written copy-on-write.

Writing a stage and reading it back cuts the lineage, so a lost executor
recomputes from the last written table instead of from the raw scans.

Every write of a table goes to a new version folder ``<root>/<name>/v=<id>``
(ids sort by write time) and nothing is ever deleted: a table's current
content is its latest version that Spark committed (the one holding
``_SUCCESS``).  Overwriting a table therefore replaces what readers see
without removing earlier files, and a job that dies half-way leaves only an
uncommitted version that readers ignore.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_version_id() -> str:
    """Version ids sort in write order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


class TableStore:
    """Versioned Parquet tables under one root folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Folder for a new version of ``name``; write it with mode ``errorifexists``."""
        return f"{self.table_path(name)}/v={new_version_id()}"

    def current_path(self, name: str) -> str | None:
        """Folder of the latest committed version of ``name``, if any."""
        versions = [v for v in list_folders(self.spark, self.table_path(name)) if v.startswith("v=")]
        for v in reversed(versions):
            path = f"{self.table_path(name)}/{v}"
            if committed(self.spark, path):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it as read back."""
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.new_path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write_json(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as JSON lines (NULLs kept as ``null``), one file for a one-row report."""
        (df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false")
         .json(self.new_path(name)))

    def read_json(self, name: str, schema: T.StructType | str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of report {name!r} under {self.root}")
        return self.spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, columns in ``df`` order, ISO dates, NULLs as empty fields.

    Doubles are written in Java's round-trip representation, so reading them
    back gives the same bits.  ``path`` must not exist yet.
    """
    (df.write.mode("errorifexists")
       .option("header", "true")
       .option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema (never inferred)."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("nullValue", "")
            .option("mode", "FAILFAST")
            .csv(path))


__all__ = ["TableStore", "write_csv", "read_csv", "exists", "list_folders", "committed", "new_version_id"]
