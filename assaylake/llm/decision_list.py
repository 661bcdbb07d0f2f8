"""Learn interpretable rejection rules by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown one condition at a time on two thirds of the labelled rows and pruned on the remaining third. The
rows it covers are then removed, and the next rule is learned from the rest. Each step is a single aggregation over all
labelled rows; only a log-scale histogram or a few counts are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnan,
    isnotnull,
    lit,
    log1p,
    nanvl,
    pmod,
    rint,
    signum,
    struct,
    when,
    xxhash64,
)

from assaylake.functions.columns import all_of, as_column, is_true, typed_null, quoted
from assaylake.session import stage

# Candidate thresholds lie between bins about 3% wide; values closer to 0 than the narrowest bin share one bin.
_BINS_PER_LOG_UNIT = 32
_BIN_RESOLUTION = 1e-4
# Smooth precision toward the base rate with this fraction of the rows, so low-support conditions do not win by chance.
_SMOOTHING_SHARE = 0.01


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate (`>` or `<=`) on a statistic. Null and NaN satisfy neither comparison."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        return (
            (value > self.threshold) & ~isnan(value)
            if self.above
            else value <= self.threshold
        )

    def __str__(self) -> str:
        return (
            f"{quoted(self.statistic)} {'>' if self.above else '<='} {self.threshold!r}"
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a row, with its true (`right`) and false (`wrong`) positive counts."""

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a CASE expression that returns the SQL text of the first rule to reject a row, or null if none does."""
        case_expr = typed_null("string")
        for index, rule in enumerate(self.rules):
            is_match = all_of(
                condition.holds(as_column(condition.statistic))
                for condition in rule.conditions
            )
            case_expr = (case_expr.when if index else when)(is_match, str(rule))
        return case_expr


class _Split(NamedTuple):
    """A candidate split. `gap` is the relative distance between the nearest values on either side of its threshold."""

    smoothed_precision: float
    gap: float
    condition: Condition
    right: int
    wrong: int


def learn_decision_list(
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    reject: Column,
    *,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
    max_rules: int = 16,
) -> DecisionList:
    """Learn rules over the numeric `feature_cols` that identify the rows where `reject` is true.

    Learning stops at the first rule with fewer than `min_support` true positives, or with precision below
    `min_precision` on either the pruning holdout or all rows. Rows with a null label are ignored. Duplicate rows are
    each counted and fall on the same side of the train/holdout split. Ties between thresholds are broken by gap, then
    by column name, so the result is independent of row order and partitioning. Unless both classes are present, the
    list is empty and rejects nothing.
    """
    features = struct(
        *(
            nanvl(as_column(name).cast("double"), typed_null("double")).alias(name)
            for name in feature_cols
        )
    )
    examples_df = labelled_df.select(
        features.alias("values"), reject.alias("reject")
    ).filter(isnotnull("reject"))
    uncovered_df = stage(
        examples_df.withColumn("held_back", pmod(xxhash64("values"), lit(3)) == 0)
    )

    rules: list[Rule] = []
    while len(rules) < max_rules:
        train_df = uncovered_df.filter("NOT held_back")
        if not (conditions := _grow_rule(train_df, feature_cols, max_conditions)):
            break
        rule, holdout_rule = _prune_rule(
            uncovered_df, _relax_thresholds(train_df, conditions, min_precision)
        )
        below_min_precision = any(
            scored.right < min_precision * (scored.right + scored.wrong)
            for scored in (rule, holdout_rule)
        )
        if below_min_precision or rule.right < min_support:
            break
        rules.append(rule)
        uncovered_df = uncovered_df.filter(~_matches_conditions(rule.conditions))
    return DecisionList(tuple(rules))


def _matches_conditions(conditions: Sequence[Condition]) -> Column:
    return is_true(
        all_of(
            condition.holds(col("values")[condition.statistic])
            for condition in conditions
        )
    )


def _grow_rule(
    examples_df: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> tuple[Condition, ...]:
    """Greedily add the highest-precision condition until there are no false positives or no split improves the rule."""
    conditions: tuple[Condition, ...] = ()
    while len(conditions) < max_conditions:
        bins = _compute_histograms(
            examples_df.filter(_matches_conditions(conditions)), feature_cols
        )
        splits = [
            split
            for name in feature_cols
            for split in _generate_candidate_splits(
                name, [row for row in bins if row.name == name]
            )
        ]
        if not splits:
            break
        best_split = max(splits)
        conditions += (best_split.condition,)
        if not best_split.wrong:
            break
    # Deduplicate by feature and direction, keeping the latest threshold.
    return tuple(
        {
            (condition.statistic, condition.above): condition
            for condition in conditions
        }.values()
    )


def _relax_thresholds(
    examples_df: DataFrame, conditions: tuple[Condition, ...], min_precision: float
) -> tuple[Condition, ...]:
    """Relax each threshold while the added rows meet `min_precision`, since precision alone sets it too tightly."""

    def score_split(split: _Split) -> tuple[float, _Split]:
        return split.right - min_precision * (split.right + split.wrong), split

    for index, current in enumerate(conditions):
        before = conditions[:index]
        after = conditions[index + 1 :]
        bins = _compute_histograms(
            examples_df.filter(_matches_conditions(before + after)), [current.statistic]
        )
        if splits := [
            split
            for split in _generate_candidate_splits(current.statistic, bins)
            if split.condition.above == current.above
        ]:
            conditions = (*before, max(splits, key=score_split).condition, *after)
    return conditions


def _compute_histograms(
    examples_df: DataFrame, feature_cols: Sequence[str]
) -> list[Row]:
    feature_map = create_map(
        *(part for name in feature_cols for part in (lit(name), col("values")[name]))
    )
    unpivoted_df = examples_df.select(
        "reject", explode(feature_map).alias("name", "value")
    )
    bin_index = rint(
        signum("value") * log1p(F.abs("value") / _BIN_RESOLUTION) * _BINS_PER_LOG_UNIT
    )
    bins_df = unpivoted_df.groupBy("name", bin_index.alias("bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if("reject").alias("rejects"),
        count("*").alias("rows"),
    )
    return bins_df.collect()


def _generate_candidate_splits(feature_col: str, bins: list[Row]) -> Iterator[_Split]:
    """Yield every split whose precision exceeds the base rejection rate."""
    total_rejects = sum(row.rejects for row in bins)
    total_rows = sum(row.rows for row in bins)
    non_null_bins = sorted(
        (row for row in bins if row.bin is not None), key=lambda row: row.bin
    )
    non_null_rejects = sum(row.rejects for row in non_null_bins)
    non_null_rows = sum(row.rows for row in non_null_bins)
    left_rejects = left_rows = 0
    for lower, upper in pairwise(non_null_bins):
        left_rejects = left_rejects + lower.rejects
        left_rows = left_rows + lower.rows
        if not math.isfinite(width := upper.low - lower.high):
            continue
        gap = width / (abs(upper.low) + abs(lower.high))
        for above, true_positives, n_covered in (
            (False, left_rejects, left_rows),
            (True, non_null_rejects - left_rejects, non_null_rows - left_rows),
        ):
            if true_positives * total_rows > total_rejects * n_covered:
                precision = (true_positives + _SMOOTHING_SHARE * total_rejects) / (
                    n_covered + _SMOOTHING_SHARE * total_rows
                )
                condition = Condition(
                    feature_col, above, _round_between(lower.high, upper.low)
                )
                yield _Split(
                    precision,
                    gap,
                    condition,
                    true_positives,
                    n_covered - true_positives,
                )


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= tolerance)


def _prune_rule(
    examples_df: DataFrame, conditions: tuple[Condition, ...]
) -> tuple[Rule, Rule]:
    """Return the shortest rule prefix with the best holdout score, evaluated on all rows and on the holdout set."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    match_counts = array(
        *(count_if(_matches_conditions(prefix)) for prefix in prefixes)
    )
    groups = (
        examples_df.groupBy("held_back", "reject")
        .agg(match_counts.alias("hits"))
        .collect()
    )

    def evaluate_prefix(index: int, rows: list[Row]) -> Rule:
        true_positives, false_positives = (
            sum(row.hits[index] for row in rows if row.reject == label)
            for label in (True, False)
        )
        return Rule(prefixes[index], true_positives, false_positives)

    holdout_rules = [
        evaluate_prefix(index, [row for row in groups if row.held_back])
        for index in range(len(prefixes))
    ]
    best_rule = max(holdout_rules, key=lambda rule: rule.right - rule.wrong)
    return evaluate_prefix(len(best_rule.conditions) - 1, groups), best_rule
