"""Shared Spark session and data snapshot fixtures."""

from __future__ import annotations

import pytest

from storelens import build_session
from storelens.operators.sizing import BROADCAST_LIMIT_SETTING
from tests.snapshots import generate_edge_case_rows, write_snapshot
from tests.support import data_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run many short queries, which do not benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", settings)  # Retry failed tasks once.
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def no_broadcasts(spark):
    """Return a session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_LIMIT_SETTING, -1)
    return session


@pytest.fixture(scope="session")
def chain():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
