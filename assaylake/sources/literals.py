"""Build small DataFrames from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with nulls for missing fields. Unlike `createDataFrame`, this starts no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = from_json(lit(json.dumps(list(rows), default=str)), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_literal_df(spark, [], schema).limit(0)
