"""Data quality check kinds available to contracts.

Each kind is a function that builds one of three test types from a check's arguments. To register a new kind:

    @register_check_kind("non_blank")
    def non_blank(column):
        return RowTest(passes=F.trim(column) != "", applies=F.isnotnull(column))
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import avg, count, expr, lit

from assaylake.contracts import Check, ContractError
from assaylake.functions.columns import all_of, any_of, as_column, literal, is_true


def _always_true() -> Column:
    return lit(True)


@dataclass(frozen=True, eq=False)
class RowTest:
    """Require every row matching `applies` to satisfy `passes`."""

    passes: Column
    applies: Column = field(default_factory=_always_true)

    @property
    def fails(self) -> Column:
        return self.applies & ~is_true(self.passes)


@dataclass(frozen=True, eq=False)
class UniqueKeyTest:
    """Require `columns` to form a unique key among the rows matching `applies`."""

    columns: tuple[str, ...]
    applies: Column = field(default_factory=_always_true)


@dataclass(frozen=True, eq=False)
class AggregateTest:
    """Require the aggregate `figure` to be non-null and within inclusive bounds. `applies` marks its input rows.

    `summed` means the metric needs only a few partial sums from each task, unlike a median or a distinct count.
    """

    figure: Column
    at_least: float | None = None
    at_most: float | None = None
    applies: Column = field(default_factory=_always_true)
    summed: bool = False

    def accepts(self, figure: float | None) -> bool:
        if figure is None:
            return False
        return (self.at_least is None or figure >= self.at_least) and (
            self.at_most is None or figure <= self.at_most
        )


Test = RowTest | UniqueKeyTest | AggregateTest

_CHECK_REGISTRY: dict[str, Callable[..., Test]] = {}


def register_check_kind(
    name: str,
) -> Callable[[Callable[..., Test]], Callable[..., Test]]:
    """Register the decorated function so contracts can reference it as `kind: <name>`."""

    def register(builder: Callable[..., Test]) -> Callable[..., Test]:
        _CHECK_REGISTRY[name] = builder
        return builder

    return register


def build_test(check: Check) -> Test:
    if check.kind not in _CHECK_REGISTRY:
        raise ContractError(
            f"check {check.id!r} has unknown kind {check.kind!r}; choose from {sorted(_CHECK_REGISTRY)}"
        )
    try:
        return _CHECK_REGISTRY[check.kind](**check.arguments)
    except (TypeError, ValueError) as error:
        raise ContractError(
            f"check {check.id!r} has wrong arguments: {error}"
        ) from None


@register_check_kind("row_count")
def row_count(at_least: int | None = None, at_most: int | None = None) -> AggregateTest:
    return AggregateTest(count("*"), at_least, at_most, summed=True)


@register_check_kind("mean")
def mean(
    column: str, at_least: float | None = None, at_most: float | None = None
) -> AggregateTest:
    return AggregateTest(
        avg(as_column(column)),
        at_least,
        at_most,
        _skip_nulls_filter([column]),
        summed=True,
    )


@register_check_kind("aggregate")
def aggregate(
    figure: str, at_least: float | None = None, at_most: float | None = None
) -> AggregateTest:
    """Check that a numeric Spark SQL aggregate expression is within bounds."""
    return AggregateTest(expr(figure), at_least, at_most)


@register_check_kind("unique")
def unique(column: str) -> UniqueKeyTest:
    return compound_unique([column])


@register_check_kind("compound_unique")
def compound_unique(
    column_list: Sequence[str], skip_nulls: str = "all"
) -> UniqueKeyTest:
    return UniqueKeyTest(
        tuple(column_list), _skip_nulls_filter(column_list, skip_nulls)
    )


@register_check_kind("not_null")
def not_null(column: str) -> RowTest:
    return RowTest(as_column(column).isNotNull())


@register_check_kind("between")
def between(column: str, at_least: Any = None, at_most: Any = None) -> RowTest:
    bounds = ((operator.ge, at_least), (operator.le, at_most))
    conditions = [
        compare(as_column(column), literal(bound))
        for compare, bound in bounds
        if bound is not None
    ]
    if not conditions:
        raise ValueError("at_least or at_most is needed")
    return RowTest(all_of(conditions), _skip_nulls_filter([column]))


@register_check_kind("in_set")
def in_set(column: str, values: Sequence[Any]) -> RowTest:
    return RowTest(
        as_column(column).isin([literal(value) for value in values]),
        _skip_nulls_filter([column]),
    )


@register_check_kind("matches")
def matches(column: str, pattern: str) -> RowTest:
    """Check that values contain a match for the Java regex `pattern`. Anchor it to require a full match."""
    return RowTest(as_column(column).rlike(pattern), _skip_nulls_filter([column]))


@register_check_kind("pair_order")
def pair_order(
    column: str, above: str, or_equal: bool = False, skip_nulls: str = "any"
) -> RowTest:
    compare = operator.ge if or_equal else operator.gt
    return RowTest(
        compare(as_column(column), as_column(above)),
        _skip_nulls_filter([column, above], skip_nulls),
    )


@register_check_kind("condition")
def condition(holds: str, where: str = "true") -> RowTest:
    """Check that every row matching `where` satisfies the Spark SQL predicate `holds`."""
    return RowTest(expr(holds), expr(where))


def _skip_nulls_filter(columns: Sequence[str], skip_nulls: str = "any") -> Column:
    """Return a predicate that excludes rows where `any` or `all` of the columns are null. `never` keeps every row."""
    if skip_nulls == "never":
        return _always_true()
    if skip_nulls not in ("any", "all"):
        raise ValueError("skip_nulls must be any, all or never")
    not_null_conditions = [as_column(column).isNotNull() for column in columns]
    return (
        all_of(not_null_conditions)
        if skip_nulls == "any"
        else any_of(not_null_conditions)
    )
