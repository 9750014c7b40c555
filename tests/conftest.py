import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from estatelake.session import JOB_CONF

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="estatelake-tests-")
    b = (SparkSession.builder.master("local[*]").appName("estatelake-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", os.path.join(scratch, "shared")))
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    session = b.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
