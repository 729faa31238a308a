from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from feedpulse.session import create_session

    extra = {}
    # Tests run in local mode; give them a checkpoint folder only when none is configured.
    from pyspark import SparkConf

    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="feedpulse-tests-")
    session = create_session("local[4]", app_name="feedpulse-tests", shuffle_partitions=8, extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from feedpulse.session import work_dir

    return work_dir(spark, "test")
