"""Tests for execution properties that only matter on a cluster and do not show up in local query results."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig

from assaylake.marts.catalog import MARTS
from assaylake.quality.trends import check_drift
from assaylake.reports.catalog import REPORTS
from assaylake.session import run_concurrently, materialize, shared_folder, stage
from assaylake.sources.feeds import ORDERS
from assaylake.tables import Archive
from tests.support.frames import tuples
from tests.support.plans import get_physical_plan, settings


def test_marts_and_reports_avoid_forced_broadcasts_cross_joins_and_row_wise_udfs(
    spark, empty_archive
):
    builders = MARTS | REPORTS
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = run_concurrently(
            spark,
            lambda build: get_physical_plan(build(Archive(spark, empty_archive))),
            builders.values(),
        )
    banned_ops = ("Broadcast", "CartesianProduct", "BatchEvalPython")
    assert [
        (name, op)
        for name, plan in zip(builders, plans, strict=True)
        for op in banned_ops
        if op in plan
    ] == []


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, awkward_archive
):
    plan = get_physical_plan(Archive(spark, awkward_archive).silver(ORDERS))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle


def test_top_products_uses_partial_window_group_limit(spark, awkward_archive):
    assert "row_number(), 10, Partial" in get_physical_plan(
        MARTS["top_products"](Archive(spark, awkward_archive))
    )


def test_gate_payload_is_parsed_once(spark, awkward_archive):
    assert (
        get_physical_plan(
            check_drift(Archive(spark, awkward_archive).gate_runs()), "formatted"
        ).count("from_json(")
        == 1
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())

    materialized_df = materialize(spark.range(5))

    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - existing_checkpoints
    )
    assert "Range" not in get_physical_plan(materialized_df)


def test_staged_rows_are_read_from_shared_folder(spark):
    staged_df = stage(spark.range(2, numPartitions=1))
    (path,) = staged_df.inputFiles()
    assert urlparse(path).path.startswith(urlparse(shared_folder(spark)).path)
    assert tuples(staged_df) == [(0,), (1,)]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(RuntimeConfig, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)


def test_run_concurrently_inherits_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        group_ids = run_concurrently(
            spark, lambda _: sc.getLocalProperty("spark.jobGroup.id"), range(2)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert group_ids == ["nightly", "nightly"]
