from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spanledger.session import build_session, settings
from spanledger.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        **{
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["as_is", "as_if_huge"])
def any_size(request) -> None:
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
