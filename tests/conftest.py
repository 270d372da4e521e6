"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live in ``$TEST_DATA_DIR/sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def _configured_checkpoint_dir() -> str | None:
    """spark.checkpoint.dir from the installation's spark-defaults.conf, if any."""
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    conf = os.path.join(os.environ.get("SPARK_CONF_DIR", os.path.join(home, "conf")), "spark-defaults.conf")
    if not os.path.exists(conf):
        return None
    with open(conf) as fh:
        for line in fh:
            parts = line.split(None, 1)
            if len(parts) == 2 and parts[0] == "spark.checkpoint.dir":
                return parts[1].strip()
    return None


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder
    # Jobs write under spark.checkpoint.dir; give the tests their own folder
    # when the environment names none.
    if not _configured_checkpoint_dir():
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="canopy-tests-"))
    builder = (
        builder.master("local[*]")
        .appName("canopy-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="canopy-test-")
