"""Helpers for inspecting query plans and temporarily overriding Spark configuration."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or the final AQE plan if an action has run on this DataFrame instance."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
