"""Reports on cast failures and hard rule violations: rejected rows, rejection reasons and upstream corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from assaylake.functions.columns import all_of, safe_divide, explode_rows, total
from assaylake.functions.times import hours_between
from assaylake.operators.conform import raw_column_name
from assaylake.operators.frames import lookup_join, union_all
from assaylake.operators.quarantine import REASON_COLUMN
from assaylake.operators.running import running_min, with_running_aggregates
from assaylake.operators.sampling import sample_per_stratum
from assaylake.session import materialize, stage
from assaylake.sources.feeds import ARRIVAL_COLUMNS, EVENT_FEEDS, SOURCES, Source
from assaylake.sources.literals import create_literal_df
from assaylake.tables import Tables


def rule_counts(tables: Tables) -> DataFrame:
    """Count the raw rows that violate each hard rule, and those for which it is the first violation."""

    def count_violations(source: Source) -> DataFrame:
        metrics = explode_rows(
            {
                "reason": lit(rule.reason),
                "rejected_rows": count_if(col(REASON_COLUMN) == rule.reason),
                "breaking_rows": count_if(expr(rule.condition)),
            }
            for rule in tables.contract(source).hard_rules
        )
        evaluated = tables.conformed(source).judged
        return evaluated.agg(
            lit(source.raw_table).alias("table_name"),
            metrics,
            count("*").alias("total_rows"),
        )

    violation_counts = union_all(
        count_violations(source)
        for source in SOURCES
        if tables.contract(source).hard_rules
    )
    return violation_counts.withColumn(
        "rejected_share", safe_divide("rejected_rows", "total_rows")
    )


def recovery(tables: Tables) -> DataFrame:
    """Summarise the recovery outcomes of rejected event rows per feed and reason.

    A row is `healed` if a valid row with the same key arrived in the same or a later load, `stale` if one only arrived
    earlier, `lost` if none arrived, and `keyless` if its key is incomplete. Valid rows are first filtered to keys that
    have a rejected row.
    """
    is_valid = isnull("reason")
    has_key = isnotnull("key")
    rows = union_all(_keyed_quarantine_reasons(tables, feed) for feed in EVENT_FEEDS)
    rejects = stage(
        rows.filter(~is_valid).groupBy(*rows.columns).agg(count("*").alias("copies"))
    )
    rejected_keys = rejects.filter(has_key).select("feed", "key").distinct()
    matching_valid_rows = (
        lookup_join(rows, rejected_keys, "feed", "key", how="left_semi")
        .filter(is_valid)
        .distinct()
    )
    key_history = with_running_aggregates(
        union_all(
            [rejects.filter(has_key), materialize(matching_valid_rows)]
        ).withColumn("is_valid", is_valid),
        ["feed", "key"],
        ["ingestion_ts", "is_valid"],
        to_date("ingestion_ts"),
        {"healed_at": running_min(when(is_valid, col("ingestion_ts")))},
        totals={"valid_loads": is_valid.cast("int")},
        descending=True,
    )
    outcome = (
        when(~has_key, "keyless")
        .when(isnotnull("healed_at"), "healed")
        .when(col("valid_loads") > 0, "stale")
        .otherwise("lost")
    )
    total_recovery_hours = F.sum(
        col("copies") * hours_between("ingestion_ts", "healed_at")
    )
    return (
        union_all([key_history.filter(~is_valid), rejects.filter(~has_key)])
        .groupBy("feed", "reason", outcome.alias("outcome"))
        .agg(
            F.sum("copies").alias("row_count"),
            (total_recovery_hours / F.sum("copies")).alias("avg_hours_to_heal"),
        )
    )


def audit_sample(tables: Tables, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of rejected rows for manual review, stratified by feed and reason."""
    rejects = union_all(
        tables.conformed(feed).rejected.select(
            lit(feed.name).alias("feed"),
            col(REASON_COLUMN).alias("reason"),
            "order_id",
            *ARRIVAL_COLUMNS,
        )
        for feed in EVENT_FEEDS
    )
    sample = sample_per_stratum(rejects, ["feed", "reason"], size, seed)
    return sample.select(
        "feed", "reason", "sample_no", "stratum_rows", "order_id", *ARRIVAL_COLUMNS
    )


def cast_losses(tables: Tables) -> DataFrame:
    """Count the strings silently cast to null in each typed column and report the most frequent unparseable value."""
    columns = {
        source: names
        for source in SOURCES
        if (names := _parsed_columns(tables, source))
    }
    placeholders = create_literal_df(
        tables.spark,
        (
            {"table_name": source.raw_table, "column_name": name}
            for source, names in columns.items()
            for name in names
        ),
        "table_name string, column_name string",
    )
    cast_failed = isnotnull("lost_text")
    frequency_sort_key = when(cast_failed, struct(-col("count"), "lost_text"))
    return (
        union_all(
            [
                placeholders,
                *(
                    _count_parse_outcomes(tables, source, names)
                    for source, names in columns.items()
                ),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            total("count", where=~col("readable") & ~cast_failed).alias("null_rows"),
            total("count", where=cast_failed).alias("unreadable_rows"),
            total("count", where=col("readable")).alias("readable_rows"),
            min_by("lost_text", frequency_sort_key).alias("top_unreadable"),
            F.max(when(cast_failed, col("count")).otherwise(0)).alias(
                "top_unreadable_rows"
            ),
        )
    )


def _keyed_quarantine_reasons(tables: Tables, feed: Source) -> DataFrame:
    """Return each row's load time, quarantine `reason` and conformed `key` as an array (null if any part is null)."""
    key = tables.contract(feed).key
    composite_key = when(
        all_of(map(isnotnull, key)), array(*(col(name).cast("string") for name in key))
    )
    return tables.conformed(feed).judged.select(
        lit(feed.name).alias("feed"),
        composite_key.alias("key"),
        "ingestion_ts",
        col(REASON_COLUMN).alias("reason"),
    )


def _parsed_columns(tables: Tables, source: Source) -> list[str]:
    columns = tables.contract(source).columns
    return [
        spec.name
        for spec in columns
        if spec.type != "string" and source.raw_types.get(spec.name) == "string"
    ]


def _count_parse_outcomes(
    tables: Tables, source: Source, column_names: list[str]
) -> DataFrame:
    """Count parsed values, nulls and occurrences of each unparseable string per column."""
    outcomes = explode_rows(
        {
            "column_name": lit(name),
            "readable": isnotnull(name),
            "lost_text": when(isnull(name), col(raw_column_name(name))),
        }
        for name in column_names
    )
    counts = (
        tables.conformed(source)
        .typed.select(outcomes)
        .groupBy("column_name", "readable", "lost_text")
        .count()
    )
    return counts.withColumn("table_name", lit(source.raw_table))
