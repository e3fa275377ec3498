import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ludorank.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    b = (SparkSession.builder.master("local[4]").appName("ludorank-tests")
         .config("spark.sql.shuffle.partitions", "8").config("spark.driver.memory", "4g")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ludorank-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ludorank-test-")
