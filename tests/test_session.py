"""The shared folder of a session that names none."""

import subprocess
import sys

from issuerscope.session import folder_uri

PLAIN_SESSION = """
from pyspark.sql import SparkSession
from issuerscope.session import run_folder
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
folders = [run_folder(spark, "a") for _ in range(3)]
assert len({folder.rpartition("/")[0] for folder in folders}) == 1, folders
"""


def test_a_plain_local_session_keeps_one_root():
    subprocess.run([sys.executable, "-c", PLAIN_SESSION], check=True, timeout=120)


def test_folder_uris():
    assert [folder_uri(p) for p in ("/a/b", "file:/a/b", "file:///a/b", "hdfs://x/a")] == ["file:///a/b"] * 3 + ["hdfs://x/a"]
