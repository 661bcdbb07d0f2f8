"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in path length. A node's neighbours are aggregated to their minimum rather
than collected, so the edges of a high-degree node do not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from assaylake.operators.frames import lookup_join
from assaylake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Roots, including isolated nodes, have no row of their own.
    """
    directed_edges = edges.filter(col("a") != col("b"))
    directed_edges = directed_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _has_converged(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        lookup_join(edges, root_minima, "root")
        .select("node", coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node either points to a single root or is a root, but not both."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    is_unconverged = bool_or(col("end") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
