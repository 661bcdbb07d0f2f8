from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support.plans import settings


@pytest.fixture(scope="session")
def typical_rows(typical_archive: str) -> Callable[[str], list[dict]]:
    return lambda table: pq.read_table(f"{typical_archive}/{table}.parquet").to_pylist()


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing, so small inputs shuffle like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
