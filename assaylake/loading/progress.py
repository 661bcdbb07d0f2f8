"""Monotonic order progress: a stale, late-arriving record never reverts an order to an earlier stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, greatest, lit, struct, when

from assaylake.functions.columns import total
from assaylake.lakehouse import Lakehouse
from assaylake.operators.merge import PERIOD_COLUMN, incoming, is_later, stored, upsert
from assaylake.operators.running import hour_block, running_max, with_running_aggregates
from assaylake.sources.feeds import ORDERS
from assaylake.sources.table import Table

# The statuses at each stage of the order lifecycle. Any other status is stage 0.
STATUSES_BY_STAGE = {
    1: ["created"],
    2: ["approved"],
    3: ["invoiced", "processing"],
    4: ["shipped"],
    5: ["delivered", "canceled", "unavailable"],
}

# Columns used only by the merge, including the arrival-order tiebreaker and the last batch that contained the order.
METADATA_COLUMNS = ("tie_break", "last_batch", PERIOD_COLUMN)

_STATE_COLUMNS = (
    "order_status",
    "stage",
    "days_to_delivery",
    "ingestion_ts",
    "tie_break",
)


def get_progress_table(lake: Lakehouse) -> Table:
    """Return the order progress table. `refused_rows` counts the rows that arrived after a higher stage."""
    schema = f"""order_id string, order_status string, stage int, days_to_delivery int, ingestion_ts timestamp_ntz,
                 refused_rows bigint, tie_break array<string>, last_batch bigint, {PERIOD_COLUMN} date"""
    return lake.table("silver", "order_progress", schema)


def merge_progress(lake: Lakehouse, raw_df: DataFrame, batch_id: int) -> None:
    """Upsert the next batch of raw orders, split at any point in arrival order. Retries are detected by `batch_id`."""
    should_advance = is_later(["stage", "ingestion_ts", "tie_break"])
    updates = {
        name: when(should_advance, incoming(name)).otherwise(stored(name))
        for name in _STATE_COLUMNS
    }
    updates["refused_rows"] = stored("refused_rows") + get(
        incoming("refused_after"), stored("stage")
    )
    upsert(
        get_progress_table(lake),
        _get_highest_stage_rows(lake, raw_df).withColumn(
            "last_batch", lit(batch_id).cast("bigint")
        ),
        ["order_id"],
        lake.period_of("ingestion_ts"),
        update_if=is_later(["last_batch"]),
        updates=updates,
        keys_are_unique=True,
    )


def status_to_stage(status_col: str) -> Column:
    return coalesce(
        *(
            when(col(status_col).isin(statuses), stage)
            for stage, statuses in STATUSES_BY_STAGE.items()
        ),
        lit(0),
    )


def _get_highest_stage_rows(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Return each order's latest highest-stage row in the batch, with stale row counts per possible stored stage."""
    batch = lake.conformed(ORDERS, raw_df)
    _, *tiebreakers = batch.arrival_order("order_status", "days_to_delivery")
    sort_cols = ["ingestion_ts", "tie_break"]
    ranking_cols = list(dict.fromkeys(["stage", *sort_cols, *_STATE_COLUMNS]))
    events_df = batch.valid.withColumns(
        {"stage": status_to_stage("order_status"), "tie_break": array(*tiebreakers)}
    )
    # Duplicate rows fall in the same block, so pre-aggregate them into counts before they are shuffled together.
    events_df = events_df.groupBy("order_id", *ranking_cols).count()
    events_df = with_running_aggregates(
        events_df,
        ["order_id"],
        sort_cols,
        hour_block("ingestion_ts"),
        {"reached": running_max("stage")},
    )

    stale_counts_by_stage = [
        total("count", where=col("stage") < greatest("reached", lit(stored_stage)))
        for stored_stage in range(max(STATUSES_BY_STAGE) + 1)
    ]
    per_order_df = events_df.groupBy("order_id").agg(
        F.max(struct(*ranking_cols)).alias("furthest"),
        stale_counts_by_stage[0].alias("refused_rows"),
        array(*stale_counts_by_stage).alias("refused_after"),
    )
    return per_order_df.select(
        "*", *(f"furthest.{name}" for name in _STATE_COLUMNS)
    ).drop("furthest")
