from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from martwright.session import start_session
from tests.awkward_shop import EdgeCaseShopGenerator, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    with ExitStack() as stack:

        def override_conf(settings: dict[str, str]) -> None:
            for key, value in settings.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield override_conf


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return EdgeCaseShopGenerator(7).tables()


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory, awkward_tables) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def shop(request) -> str:
    """Parametrize a test over the realistic sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
