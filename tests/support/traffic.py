"""Helpers for measuring Spark shuffle and input metrics."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def make_long_id(number: int, namespace: str = "") -> str:
    """Return a synthetic high-entropy ID that resists compression and dominates the row size."""
    return hashlib.shake_128(f"{namespace}{number}".encode()).hexdigest(256)


ID_BYTES = len(make_long_id(0))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by all tasks in a local session while `action` runs."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[Any]:
    """Run `action` and return the metrics for each stage of the jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
