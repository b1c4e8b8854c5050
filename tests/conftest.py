import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, HERE)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [os.path.dirname(HERE), os.environ.get("PYTHONPATH")]))

# Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_ROOT}/odd"


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_ROOT}/sf0.001"
