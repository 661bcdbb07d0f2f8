"""A change log of order statuses, with the time spent in each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, lit, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.columns import is_true
from assaylake.functions.times import hours_between
from assaylake.lakehouse import Lakehouse
from assaylake.operators.dedupe import latest_per_key
from assaylake.operators.frames import lookup_join
from assaylake.operators.merge import PERIOD_COLUMN, is_later, upsert
from assaylake.operators.running import (
    hour_block,
    running_max,
    running_sum,
    with_running_aggregates,
)
from assaylake.operators.sieve import apply_bloom_filter
from assaylake.session import cached
from assaylake.sources.feeds import ORDERS
from assaylake.sources.table import BATCH_ID, Table
from assaylake.streaming.runner import run_stream

_TABLE_NAME = "order_transitions"


def order_transitions_table(lake: Lakehouse) -> Table:
    schema = f"""order_id string, step_no int, from_status string, to_status string, changed_at timestamp_ntz,
                 hours_in_previous double, {BATCH_ID} bigint"""
    return lake.table("silver", _TABLE_NAME, schema)


def late_events_table(lake: Lakehouse) -> Table:
    """Return the table of distinct events excluded from the log for predating their order's last logged transition."""
    schema = f"order_id string, order_status string, ingestion_ts timestamp_ntz, source_file string, {BATCH_ID} bigint"
    return lake.table("dq", f"{_TABLE_NAME}_late", schema)


def log_transitions(lake: Lakehouse, interval: str | None = None) -> StreamingQuery:
    """Stream bronze orders in ingestion order and append a row whenever an order's status changes."""
    orders = lake.bronze_table(ORDERS).read_stream()
    return run_stream(
        orders,
        partial(append_transitions, lake),
        lake.checkpoint("silver", _TABLE_NAME),
        interval,
    )


def append_transitions(lake: Lakehouse, raw: DataFrame, batch_id: int) -> None:
    """Log a batch's transitions, then upsert the latest per order into a state table to avoid scanning the log.

    If the batch is already logged, a retry only repeats the upsert.
    """
    schema = f"order_id string, step_no int, to_status string, changed_at timestamp_ntz, {PERIOD_COLUMN} date"
    state_table = Table(lake.spark, lake.state_path(_TABLE_NAME), schema)
    batch_partition = order_transitions_table(lake).partition(BATCH_ID, batch_id)
    if not batch_partition.exists():
        _write_transitions(
            lake,
            raw,
            apply_bloom_filter(state_table.read(), raw, ["order_id"]),
            batch_id,
        )
    if batch_partition.exists():
        latest_df = latest_per_key(batch_partition.read(), ["order_id"], ["step_no"])
        period = lake.period_of("changed_at")
        upsert(
            state_table,
            latest_df,
            ["order_id"],
            period,
            update_if=is_later(["step_no"]),
            keys_are_unique=True,
        )


def _write_transitions(
    lake: Lakehouse, raw: DataFrame, state_df: DataFrame, batch_id: int
) -> None:
    batch = lake.conformed(ORDERS, raw)
    order_by = batch.arrival_order("order_status")
    block = hour_block("ingestion_ts")
    # Deduplicate first: duplicate rows fall in the same block and produce no transition.
    distinct_df = batch.valid.select("order_id", *order_by, "order_status").distinct()
    with cached(lookup_join(distinct_df, state_df, "order_id")) as events:
        is_late = is_true(col("ingestion_ts") < col("changed_at"))
        late_table = late_events_table(lake)
        late_table.append_batch(
            events.filter(is_late).select(*late_table.columns[:-1]), batch_id
        )

        previous_event_agg = {
            "previous": running_max(struct(*order_by, "order_status"))
        }
        changes = with_running_aggregates(
            events.filter(~is_late), ["order_id"], order_by, block, previous_event_agg
        )
        changes = changes.withColumn(
            "from_status", coalesce("previous.order_status", "to_status")
        )
        changes = changes.filter(~equal_null("from_status", "order_status"))
        transition_aggs = {
            "steps_before": running_sum(lit(1)),
            "since": running_max("ingestion_ts"),
        }
        transitions = with_running_aggregates(
            changes, ["order_id"], order_by, block, transition_aggs
        ).select(
            "order_id",
            (zeroifnull("step_no") + col("steps_before") + 1)
            .cast("int")
            .alias("step_no"),
            "from_status",
            col("order_status").alias("to_status"),
            col("ingestion_ts").alias("changed_at"),
            hours_between(coalesce("since", "changed_at"), "ingestion_ts").alias(
                "hours_in_previous"
            ),
        )
        order_transitions_table(lake).append_batch(transitions, batch_id)
