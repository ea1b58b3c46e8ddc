from __future__ import annotations

import pytest

from claimwright.session import build_session
from claimwright.sources.workspace import Workspace
from tests import odd_data
from tests.support import get_scale_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, which is not worth its cost for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "workspace")
