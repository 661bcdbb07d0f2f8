"""General helpers for naming and combining columns."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a column builder, keyed by its arguments and the active SparkContext.

    Every column operation is a Py4J call into the JVM, and a stream would otherwise repeat hundreds per micro-batch.
    """

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


def quoted(name: str) -> str:
    """Backtick-quote a name so that Spark treats it as a single identifier, even with special characters."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact top-level column name."""
    return value if isinstance(value, Column) else col(quoted(value))


def literal(value: object) -> Column:
    """Like `F.lit`, but convert datetimes to UTC `timestamp_ntz` instead of using the system time zone."""
    if not isinstance(value, dt.datetime):
        return lit(value)
    naive_utc = value.astimezone(dt.UTC).replace(tzinfo=None) if value.tzinfo else value
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def typed_null(data_type: str) -> Column:
    return lit(None).cast(data_type)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per mapping of column names to values."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))


def total(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally only over rows matching `where`. Return 0 if there are no non-null values."""
    return zeroifnull(
        F.sum(column if where is None else when(where, as_column(column)))
    )


def to_money(amount: ColumnOrName, precision: int = 20) -> Column:
    """Cast an amount to a decimal with scale 2, replacing null with 0."""
    return zeroifnull(amount).cast(f"decimal({precision},2)")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null when `denominator` is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)
