import tempfile

import pytest

from issuerscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="text-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="text-tests-"), "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session
