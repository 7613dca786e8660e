import os
import tempfile

import duckdb
import pytest

from issuerscope.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")
ODD = os.path.join(DATA_DIR, "odd")
TABLES = ["issuers", "quotes", "headlines", "feed_payloads", "macro_payloads", "lexicon"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="issuerscope-tests-")
    session = build_session("local[4]", app_name="issuerscope-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_views(SF)


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views(ODD)
