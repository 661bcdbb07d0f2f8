"""Compute the geometric median of each group of 2D points to a guaranteed tolerance.

A group's points are never collected in one task. They are aggregated into the cells of a polar grid centred on an
initial estimate. The grid is fine near the estimate and coarse far from it, which bounds the number of cells. The
median of the cells is then solved in memory. Using a cell's centroid underestimates the mean distance to its points,
and adding its variance overestimates it, which gives a lower and an upper bound. Groups whose bounds are too far apart
run another iteration with the grid centred on the updated estimate.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    hypot,
    lit,
    ln,
    percentile_approx,
    sort_array,
    struct,
    var_pop,
)

from assaylake.operators.frames import lookup_join, union_all
from assaylake.session import materialize, stage

# The mean distance from a returned median exceeds the optimum by at most these two tolerances combined.
RELATIVE_MARGIN, ABSOLUTE_MARGIN = 1e-3, 1e-4

# A cell's size relative to its distance from the estimate. Points up to 400 apart occupy fewer than 45,000 cells.
_CELL_SIZE = 0.05
_INNER_RADIUS = ABSOLUTE_MARGIN / 4

_MAX_PASSES = 12
_MAX_CUTS = 300

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def geometric_medians(points: DataFrame) -> DataFrame:
    """Given finite points (`key`, `x`, `y`), return each non-null key with its `points` count and median `x`, `y`."""
    points = stage(points.select("key", "x", "y"))
    # Stage the estimates: if recomputed after executor loss they could differ, splitting a key across two grids.
    approx_medians = (
        percentile_approx(axis, 0.5, 100).alias(axis) for axis in ("x", "y")
    )
    estimates = stage(points.groupBy("key").agg(*approx_medians))
    schema = f"key {dict(points.dtypes)['key']}, points bigint, x double, y double, proven boolean"
    converged_dfs = []
    for _ in range(_MAX_PASSES):
        medians = materialize(
            _grid_cells(points, estimates).mapInArrow(_solve_medians, schema)
        )
        converged_dfs.append(medians.filter("proven").drop("proven"))
        estimates = medians.filter(~col("proven"))
        if estimates.isEmpty():
            return union_all(converged_dfs)
    raise ArithmeticError(
        f"no centre was proven for key {estimates.first().key!r} in {_MAX_PASSES} passes"
    )


def _grid_cells(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return one row per key with its estimate and non-empty grid cells, in coordinates relative to the estimate."""
    estimates = estimates.select(
        "key", col("x").alias("guess_x"), col("y").alias("guess_y")
    )
    dx = col("x") - col("guess_x")
    dy = col("y") - col("guess_y")
    distance = hypot(dx, dy)
    ring = ceil(
        ln(greatest(distance / _INNER_RADIUS, lit(1.0))) / math.log1p(_CELL_SIZE)
    )
    sector = floor(atan2(dy, dx) / _CELL_SIZE)
    cells = (
        lookup_join(points, estimates, "key", how="inner")
        .groupBy(
            "key", "guess_x", "guess_y", ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            count("*").alias("n"),
            avg(dx).alias("x"),
            avg(dy).alias("y"),
            (var_pop(dx) + var_pop(dy)).alias("variance"),
            F.sum(distance).alias("distances"),
        )
    )
    return cells.groupBy("key", "guess_x", "guess_y").agg(
        F.sum("n").alias("points"),
        (F.sum("distances") / F.sum("n")).alias("guess_cost"),
        sort_array(collect_list(struct("n", "x", "y", "variance"))).alias("cells"),
    )


def _solve_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["cells"].flatten()
        group_ids = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
        )
        weights = cells.field("n").to_numpy() / batch["points"].to_numpy()[group_ids]
        x, y, variance = (
            cells.field(name).to_numpy() for name in ("x", "y", "variance")
        )
        initial_cost = batch["guess_cost"].to_numpy()

        best, lower_bound = _ellipsoid_search(group_ids, weights, x, y, initial_cost)
        distance_upper_bound = np.sqrt(
            (x - best[group_ids, 0]) ** 2 + (y - best[group_ids, 1]) ** 2 + variance
        )
        cost_threshold = lower_bound * (1 + RELATIVE_MARGIN) + ABSOLUTE_MARGIN
        best_converged = (
            np.bincount(group_ids, weights * distance_upper_bound) <= cost_threshold
        )
        initial_converged = initial_cost <= cost_threshold
        best[initial_converged & ~best_converged] = 0
        yield pa.record_batch(
            {
                "key": batch["key"],
                "points": batch["points"],
                "x": batch["guess_x"].to_numpy() + best[:, 0],
                "y": batch["guess_y"].to_numpy() + best[:, 1],
                "proven": best_converged | initial_converged,
            }
        )


def _ellipsoid_search(
    group_ids: np.ndarray,
    weights: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    initial_cost: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best median found for each group's weighted cells, and a lower bound on the optimal mean distance.

    Uses the ellipsoid method, vectorized over groups: an ellipse containing the median is repeatedly halved using the
    gradient at its centre. Unlike Weiszfeld's algorithm, it does not slow down when the median is on or near a point.
    """
    num_groups = len(initial_cost)
    centre = np.zeros((num_groups, 2))
    shape = (2 * initial_cost)[:, None, None] ** 2 * np.eye(2)
    best = centre.copy()
    best_cost = np.full(num_groups, np.inf)
    lower_bound = np.zeros(num_groups)
    active = np.ones(num_groups, dtype=bool)
    for _ in range(_MAX_CUTS):
        dx = centre[:, 0][group_ids] - x
        dy = centre[:, 1][group_ids] - y
        distance = np.sqrt(dx * dx + dy * dy)
        scale = np.divide(
            weights, distance, out=np.zeros_like(distance), where=distance > 0
        )
        cost = np.bincount(group_ids, weights * distance, num_groups)
        gradient = np.column_stack(
            [
                np.bincount(group_ids, scale * dx, num_groups),
                np.bincount(group_ids, scale * dy, num_groups),
            ]
        )
        direction = np.einsum("gij,gj->gi", shape, gradient)
        max_improvement = np.sqrt(
            np.maximum(np.einsum("gi,gi->g", gradient, direction), 0)
        )

        improved = active & (cost < best_cost)
        best[improved], best_cost[improved] = centre[improved], cost[improved]
        lower_bound = np.maximum(lower_bound, cost - max_improvement)
        active &= (
            best_cost - lower_bound
            > (lower_bound * RELATIVE_MARGIN + ABSOLUTE_MARGIN) / 20
        )
        if not active.any():
            break
        step = direction[active] / max_improvement[active, None]
        centre[active] -= step / 3
        shape[active] = (
            4 / 3 * (shape[active] - 2 / 3 * step[:, :, None] * step[:, None, :])
        )
        if not (cell_mask := active[group_ids]).all():
            group_ids = group_ids[cell_mask]
            weights = weights[cell_mask]
            x = x[cell_mask]
            y = y[cell_mask]
    return best, lower_bound
