from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assaylake.lakehouse import Lakehouse
from assaylake.session import get_session
from tests.support.archives import DirtyRowGenerator, write_archive


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "lake"), prefix=f"test_{uuid.uuid4().hex[:8]}"
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_archive(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **DirtyRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_archive(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical_archive", "awkward_archive"])
def filled_archive(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
