"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from subscriber_reports.session import RECOMMENDED_CONF


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    """Scale factor 0.01: big enough to cover the dirty cases, small enough to be quick."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(f"{data_root}/odd") \
        else f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="subscriber-reports-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("subscriber-reports-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
