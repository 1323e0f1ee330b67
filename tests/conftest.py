import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerlens-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for this test's output."""
    return tempfile.mkdtemp(prefix="ledgerlens-test-")
