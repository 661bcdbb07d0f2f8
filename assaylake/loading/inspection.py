"""Queries for inspecting, reconciling and auditing loaded tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from assaylake.functions.columns import any_of, as_column, to_money, total
from assaylake.lakehouse import LAYERS, Lakehouse
from assaylake.loading.evolving import EvolvingBronzeLoader
from assaylake.operators.conform import business_columns
from assaylake.operators.frames import union_all
from assaylake.operators.quantiles import value_counts
from assaylake.operators.quarantine import REASON_COLUMN
from assaylake.session import run_concurrently
from assaylake.sources.feeds import Source
from assaylake.sources.literals import create_empty_df, create_literal_df
from assaylake.tables import Tables


def summarise_bronze(
    lake: Lakehouse, sources: Sequence[Source], source_col: str
) -> DataFrame:
    """Count rows, nulls, distinct values and characters per column, for reconciliation with the source system."""

    def count_column_values(source: Source) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, which would otherwise count as two distinct strings.
        raw_df = lake.raw(source).withColumns(
            {name: (col(name) + 0.0).cast("string") for name in source.numbers}
        )
        unpivoted_df = raw_df.unpivot([], source.columns, "column_name", "value")
        return value_counts(unpivoted_df, ["column_name"]).withColumn(
            source_col, lit(source.name)
        )

    all_columns_df = create_literal_df(
        lake.spark,
        (
            {source_col: source.name, "column_name": name}
            for source in sources
            for name in source.columns
        ),
        f"{source_col} string, column_name string",
    )
    is_text = ~col("column_name").isin(
        [name for source in sources for name in source.numbers]
    )
    return (
        union_all([*map(count_column_values, sources), all_columns_df])
        .groupBy(source_col, "column_name")
        .agg(
            total("copies").alias("row_count"),
            total("copies", where=isnull("value")).alias("null_count"),
            F.count("value").alias("distinct_count"),
            when(is_text, total(length("value") * col("copies"))).alias("char_count"),
        )
    )


def read_silver_business_columns(lake: Lakehouse, source: Source) -> DataFrame:
    """Read a silver table without its metadata columns."""
    return lake.silver(source, *business_columns(source.columns, lake.contract(source)))


def union_silver_and_quarantine(
    lake: Lakehouse, source: Source, *extra_cols: str
) -> DataFrame:
    """Union a source's silver and quarantine tables, with a `destination` column identifying each row's table."""
    columns = [*extra_cols, *business_columns(source.columns, lake.contract(source))]
    silver_df = lake.silver(source).select(lit("silver").alias("destination"), *columns)
    quarantine_df = (
        lake.quarantine_table(source)
        .read()
        .select(lit("quarantine").alias("destination"), *columns, REASON_COLUMN)
    )
    return union_all([silver_df, quarantine_df])


def summarise_source_files(lake: Lakehouse, feed: Source, sum_col: str) -> DataFrame:
    """Return per-file row counts by layer, non-null counts in undeclared columns, and the silver total of `sum_col`."""
    loader = EvolvingBronzeLoader(lake, feed.name, feed.columns)
    new_columns = sorted(
        (column for column in loader.columns() if column.header not in feed.columns),
        key=lambda column: column.header,
    )
    non_null_counts = {
        column.header: F.count(as_column(column.column)) for column in new_columns
    }
    bronze_stats = loader.table().read().groupBy("source_file")
    bronze_stats = bronze_stats.agg(
        lit(feed.name).alias("feed"),
        F.count("*").alias("bronze_rows"),
        sum(non_null_counts.values(), lit(0).cast("bigint")).alias("new_cells"),
        concat_ws(
            ",", *(when(count > 0, header) for header, count in non_null_counts.items())
        ).alias("new_columns"),
    )
    quarantine_stats = (
        lake.quarantine_table(feed)
        .read()
        .groupBy("source_file")
        .agg(F.count("*").alias("quarantined_rows"))
    )
    silver_stats = (
        lake.silver(feed)
        .groupBy("source_file")
        .agg(F.count("*").alias("silver_rows"), F.sum(sum_col).alias("sum"))
    )
    summary_df = bronze_stats.join(quarantine_stats, "source_file", "left").join(
        silver_stats, "source_file", "left"
    )
    summary_df = summary_df.fillna(0, ["quarantined_rows", "silver_rows"]).withColumn(
        "silver_total", to_money("sum")
    )
    return summary_df.drop("sum").withColumnRenamed("source_file", "file_path")


def count_catalog_rows(
    lake: Lakehouse, count_cache: dict[str, int] | None = None
) -> DataFrame:
    """Return the `row_count` of each non-empty table in the lakehouse's SQL namespaces, named as "layer.table".

    Calls that share a `count_cache` resolve every table again, but recount it only if its view or underlying files have
    changed. This is safe for the lakehouse's own tables, where every write creates files with new names.
    """
    count_cache = {} if count_cache is None else count_cache
    table_ids = [
        (layer, view.tableName)
        for layer in LAYERS
        for view in lake.spark.sql(f"SHOW TABLES IN {lake.namespace(layer)}").collect()
    ]

    def select_table_name(table_id: tuple[str, str]) -> DataFrame:
        return lake.spark.table(lake.sql_name(*table_id)).select(
            lit(".".join(table_id)).alias("table_name")
        )

    tables = dict(
        zip(
            map(".".join, table_ids),
            run_concurrently(lake.spark, select_table_name, table_ids),
            strict=True,
        )
    )
    fingerprints = {name: _fingerprint_dataframe(df) for name, df in tables.items()}
    changed_tables = [name for name in tables if fingerprints[name] not in count_cache]
    changed_df = union_all(
        [
            create_empty_df(lake.spark, "table_name string"),
            *(tables[name] for name in changed_tables),
        ]
    )
    new_counts = dict(changed_df.groupBy("table_name").count().collect())
    count_cache.update(
        {fingerprints[name]: new_counts.get(name, 0) for name in changed_tables}
    )
    row_counts = (
        {"table_name": name, "row_count": count_cache[fingerprints[name]]}
        for name in tables
    )
    return create_literal_df(
        lake.spark, row_counts, "table_name string, row_count bigint"
    ).filter(col("row_count") > 0)


def audit_silver(
    tables: Tables, feed: Source, actual_df: DataFrame | None = None
) -> DataFrame:
    """Return the keys where `actual_df` (default: the feed's silver table) differs from a full recompute from raw rows.

    A key's `finding` is the first match among "missing", "surplus", "duplicated" and "stale". `differing_columns`
    lists the columns that mismatch in any of its stored rows. Stored rows are reduced to per-column minimums and
    maximums before the shuffle: all values equal the expected value if and only if both of those do.
    """
    contract = tables.contract(feed)
    key_cols = list(contract.key)
    value_cols = [
        name
        for name in business_columns(feed.columns, contract)
        if name not in key_cols
    ]
    expected_df = (
        tables.conformed(feed)
        .current()
        .select(*key_cols, struct(*value_cols, "ingestion_ts").alias("expected"))
    )
    min_max_exprs = (
        array(F.min(struct(name)), F.max(struct(name)))[name].alias(name)
        for name in value_cols
    )
    actual_df = tables.silver(feed) if actual_df is None else actual_df
    actual_stats_df = actual_df.groupBy(*key_cols).agg(
        F.count("*").alias("stored_rows"), *min_max_exprs
    )

    def has_mismatch(name: str) -> Column:
        return any_of(
            ~col(name)[index].eqNullSafe(col("expected")[name]) for index in (0, 1)
        )

    differing_columns = concat_ws(
        ",", *(when(has_mismatch(name), name) for name in value_cols)
    )
    unmatched_finding = when(isnull("stored_rows"), "missing").when(
        isnull("expected"), "surplus"
    )
    finding = unmatched_finding.when(col("stored_rows") > 1, "duplicated").when(
        differing_columns != "", "stale"
    )
    findings_df = expected_df.join(actual_stats_df, key_cols, "full").select(
        *key_cols,
        finding.alias("finding"),
        zeroifnull("stored_rows").alias("stored_rows"),
        when(isnull(unmatched_finding), differing_columns).alias("differing_columns"),
        col("expected.ingestion_ts").alias("expected_ingestion_ts"),
    )
    return findings_df.filter(isnotnull("finding"))


def _fingerprint_dataframe(df: DataFrame) -> str:
    """Return a hash of a DataFrame's logical plan and input files."""
    return hashlib.sha256(
        repr((df.semanticHash(), sorted(df.inputFiles()))).encode()
    ).hexdigest()
