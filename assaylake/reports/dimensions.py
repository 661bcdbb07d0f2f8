"""Reports on dimension snapshots, covering history and detail beyond the current values in silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from assaylake.functions.columns import is_true
from assaylake.functions.text import normalize_name
from assaylake.loading.history import build_full_history, get_snapshot_states
from assaylake.operators.components import connected_components
from assaylake.operators.frames import lookup_join, union_all
from assaylake.operators.geometric_median import geometric_medians
from assaylake.session import materialize
from assaylake.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)
from assaylake.tables import Tables


def snapshot_changes(tables: Tables) -> DataFrame:
    """Count the added, removed, changed and unchanged keys in each snapshot relative to the previous snapshot."""
    snapshots = (
        union_all(
            _compare_key_snapshots(tables, dimension)
            for dimension in (CUSTOMERS, PRODUCTS, SELLERS, CATEGORIES)
        )
        .groupBy("dimension", "last_seen", col("ingestion_ts").alias("snapshot_ts"))
        .agg(count("key").alias("keys"), count_if("differs").alias("differing"))
        .groupBy("dimension", "snapshot_ts")
        .agg(
            F.sum("keys").alias("present"),
            F.max(struct("last_seen", "keys", "differing")).alias("recent"),
        )
    )
    dimension_window = Window.partitionBy("dimension").orderBy("snapshot_ts")
    in_previous_snapshot = col("recent.last_seen") == lag("snapshot_ts").over(
        dimension_window
    )
    retained_count = when(in_previous_snapshot, col("recent.keys")).otherwise(0)
    changed_count = when(in_previous_snapshot, col("recent.differing")).otherwise(0)
    return snapshots.select(
        "dimension",
        "snapshot_ts",
        (col("present") - retained_count).alias("added"),
        (lag("present", default=0).over(dimension_window) - retained_count).alias(
            "removed"
        ),
        changed_count.alias("changed"),
        (retained_count - changed_count).alias("unchanged"),
    )


def customer_at_purchase(tables: Tables) -> DataFrame:
    """Join each order to its customer's location as of purchase. Orders that predate all versions use the first."""
    address = struct("customer_zip_code_prefix", "customer_state")
    history = build_full_history(tables, CUSTOMERS).withColumns(
        {
            "valid_from": when(col("version_no") > 1, col("valid_from")),
            "today": max_by(address, "version_no").over(
                Window.partitionBy("customer_id")
            ),
        }
    )
    orders = tables.silver(
        ORDERS, "order_id", "customer_id", "order_purchase_timestamp"
    )
    purchase_ts = col("order_purchase_timestamp")
    has_moved = ~equal_null(
        "customer_zip_code_prefix", "today.customer_zip_code_prefix"
    )
    return (
        lookup_join(orders, history, "customer_id")
        .filter(
            ~is_true(
                (purchase_ts < col("valid_from")) | (purchase_ts >= col("valid_to"))
            )
        )
        .select(
            "order_id",
            "customer_id",
            "version_no",
            col("customer_zip_code_prefix").alias("zip_at_purchase"),
            col("customer_state").alias("state_at_purchase"),
            col("today.customer_state").alias("current_state"),
            when(isnotnull("version_no"), has_moved).alias("moved_since"),
        )
    )


def city_spellings(tables: Tables) -> DataFrame:
    """Map each customer and seller city spelling to the most frequent spelling of that city within its state."""
    locations = union_all(
        tables.silver(source, f"{source.name}_state", f"{source.name}_city").toDF(
            "state_code", "city"
        )
        for source in (CUSTOMERS, SELLERS)
    )
    spellings = (
        locations.dropna()
        .groupBy("state_code", "city")
        .agg(count("*").alias("row_count"))
        .withColumn("plain", normalize_name("city"))
    )
    frequency_sort_key = struct(-col("row_count"), "city")
    cities = spellings.groupBy("state_code", "plain").agg(
        min_by("city", frequency_sort_key).alias("preferred_city"),
        count("*").alias("spellings"),
    )
    mapped_spellings = lookup_join(spellings, cities, "state_code", "plain")
    return mapped_spellings.select(
        "state_code", "city", "row_count", "preferred_city", "spellings"
    )


def identity_groups(tables: Tables) -> DataFrame:
    """Assign each account to a group of accounts linked, directly or transitively, by shared person IDs.

    Connected components runs on a graph much smaller than the table: nodes are persons, and only accounts that have
    belonged to multiple persons create edges.
    """
    person = col("customer_unique_id")
    links = (
        tables.raw(CUSTOMERS)
        .filter(isnotnull("customer_id"))
        .select("customer_id", person)
    )
    accounts = materialize(
        links.groupBy("customer_id").agg(
            F.min(person).alias("node"),
            (F.min(person) < F.max(person)).alias("relinked"),
        )
    )
    edges = (
        lookup_join(links, accounts.filter("relinked"), "customer_id", how="inner")
        .select(person, "node")
        .toDF("a", "b")
    )
    components = connected_components(edges)

    members = lookup_join(accounts.filter(isnotnull("node")), components, "node")
    members = members.select("customer_id", coalesce("root", "node").alias("root"))
    groups = (
        union_all([members, components])
        .groupBy("root")
        .agg(
            F.min("customer_id").alias("group_id"),
            count("customer_id").alias("group_accounts"),
            (count("node") + 1).alias("group_persons"),
        )
    )
    unlinked_accounts = accounts.filter(isnull("node")).select(
        "customer_id",
        col("customer_id").alias("group_id"),
        lit(1).alias("group_accounts"),
        lit(0).alias("group_persons"),
    )
    return union_all(
        [lookup_join(members, groups, "root").drop("root"), unlinked_accounts]
    )


def robust_centres(tables: Tables) -> DataFrame:
    """Each zip prefix at the geometric median of its samples in the latest snapshot that has it."""
    samples = tables.raw(GEOLOCATION).withColumnsRenamed(
        {
            "geolocation_zip_code_prefix": "key",
            "geolocation_lat": "x",
            "geolocation_lng": "y",
        }
    )
    latest_snapshots = samples.groupBy("key").agg(
        F.max("ingestion_ts").alias("ingestion_ts")
    )
    valid_samples = samples.filter(
        col("x").between(-90, 90) & col("y").between(-180, 180)
    )
    centres = geometric_medians(
        lookup_join(
            valid_samples, latest_snapshots, "key", "ingestion_ts", how="left_semi"
        )
    )
    return centres.withColumnsRenamed(
        {"key": "zip_prefix", "x": "centre_lat", "y": "centre_lng"}
    )


def _compare_key_snapshots(tables: Tables, dimension: Source) -> DataFrame:
    """Return each `key` per snapshot with its previous snapshot time (`last_seen`) and a change flag (`differs`).

    Placeholder rows with a null key preserve snapshots that have no valid rows.
    """
    key, *attributes = dimension.columns
    key_window = Window.partitionBy(key).orderBy("ingestion_ts")
    values = struct(*attributes)
    key_changes = get_snapshot_states(tables, dimension).select(
        "ingestion_ts",
        col(key).alias("key"),
        lag("ingestion_ts").over(key_window).alias("last_seen"),
        (lag(values).over(key_window) != values).alias("differs"),
    )
    snapshot_timestamps = tables.raw(dimension).select("ingestion_ts")
    return union_all([key_changes, snapshot_timestamps]).withColumn(
        "dimension", lit(dimension.name)
    )
