import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# The folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("tidepool-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-tests-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="tidepool-test-")
