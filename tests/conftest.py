import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _builder(extra=None):
    b = (
        SparkSession.builder.master("local[4]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b


@pytest.fixture(scope="session")
def spark():
    session = _builder().getOrCreate()
    if session.sparkContext.getConf().get("spark.checkpoint.dir") is None:
        # No shared folder configured: give the tests a scratch folder of their own.
        session.stop()
        session = _builder({"spark.checkpoint.dir": tempfile.mkdtemp(prefix="shelfwise-tests-")}).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="shelfwise-run-")
