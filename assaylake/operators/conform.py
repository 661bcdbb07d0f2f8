"""Conform raw text rows to the schema declared by a contract.

Each column that is cast or case-normalized keeps its original text in `_raw_<column>`.
In quarantine this is the audit trail. In silver it breaks ties between versions from the same file.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function

from assaylake.contracts import ColumnSpec, Contract
from assaylake.functions.columns import as_column, built_once, quoted
from assaylake.functions.parsing import (
    parse_as,
    to_spark_type,
    normalize_decimal_separator,
)
from assaylake.functions.text import CASE_FUNCTIONS
from assaylake.operators.dedupe import latest_per_key
from assaylake.operators.quarantine import (
    rejected_rows,
    filter_valid_rows,
    with_quarantine_reason,
)
from assaylake.sources.feeds import ARRIVAL_COLUMNS


def raw_column_name(name: str) -> str:
    """Return the name of the column that holds a normalized column's original text."""
    return f"_raw_{name}"


def get_raw_columns(conformed: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the raw columns of a conformed DataFrame, aliased to their original `names`."""
    return [
        as_column(
            raw_column_name(name)
            if raw_column_name(name) in conformed.columns
            else name
        ).alias(name)
        for name in names
    ]


class ConformedData:
    """A batch or stream of raw rows conformed to a contract. Undeclared columns pass through."""

    def __init__(self, raw_df: DataFrame, contract: Contract) -> None:
        raw_types = dict(raw_df.dtypes)
        self.contract = contract
        self._rewrites = {
            spec.name: _normalize_column(spec, raw_types[spec.name])
            for spec in _get_specs_to_normalize(raw_types, contract)
        }
        self._derivations = {
            spec.name: F.expr(spec.derive).cast(to_spark_type(spec.type))
            for spec in contract.derived_columns
        }
        self._originals = raw_df.withColumnsRenamed(
            {name: raw_column_name(name) for name in self._rewrites}
        )

    @cached_property
    def typed(self) -> DataFrame:
        """All rows, with the declared casts, case normalization and derived columns applied."""
        return self._originals.withColumns(self._rewrites).withColumns(
            self._derivations
        )

    @cached_property
    def valid(self) -> DataFrame:
        """Rows that pass every hard rule, including all versions and duplicates."""
        return filter_valid_rows(self.typed, self.contract.hard_rules)

    @property
    def rejected(self) -> DataFrame:
        """Rows that fail a hard rule, in the quarantine schema."""
        return rejected_rows(self.typed, self.contract.hard_rules)

    @property
    def judged(self) -> DataFrame:
        """All rows with their quarantine reason, which is null for valid rows."""
        return with_quarantine_reason(self.typed, self.contract.hard_rules)

    def arrival_order(self, *columns: str) -> list[str]:
        """Return the columns that sort a key's rows by arrival: load time, file, then raw values left to right.

        If `columns` are given, trailing sort columns that cannot affect their values are pruned.
        """
        order_by = [*ARRIVAL_COLUMNS, *self._originals.columns]
        order_by = [
            name for name in dict.fromkeys(order_by) if name not in self.contract.key
        ]
        if not columns:
            return order_by
        inputs = self._inputs(columns).difference(self.contract.key)
        required = {
            raw_column_name(name) if name in self._rewrites else name for name in inputs
        }
        return order_by[
            : max(
                (index + 1 for index, name in enumerate(order_by) if name in required),
                default=1,
            )
        ]

    def current(
        self,
        *columns: str,
        per: Sequence[str] = (),
        count_as: str | None = None,
        sifted: bool = False,
    ) -> DataFrame:
        """Return the latest valid row per key by arrival order, matching silver once all rows are merged.

        `per` adds grouping columns to the key. `count_as` names a column with each group's valid row count.
        Rows are partially aggregated before the shuffle, and only the latest rows are fully cast.
        `sifted` skips that shuffle for keys with a single row, as in `latest_per_key`.

        Pass `columns` to avoid reading and shuffling the others. Spark cannot prune them automatically because
        every column is part of the arrival order.
        """
        keys = [*self.contract.key, *per]
        order_by = [name for name in self.arrival_order(*columns) if name not in keys]
        latest = latest_per_key(
            self.valid.select(*map(quoted, keys + order_by)),
            keys,
            order_by,
            count_as,
            sifted,
        )
        normalizations = {
            name: expr
            for name, expr in self._rewrites.items()
            if raw_column_name(name) in order_by and name not in keys
        }
        derivations = {
            name: expr
            for name, expr in self._derivations.items()
            if name in columns or not columns
        }
        df = latest.withColumns(normalizations).withColumns(derivations)
        return df.select(*map(quoted, columns)) if columns else df

    def _inputs(self, columns: Sequence[str]) -> set[str]:
        """Return the given columns plus any whose names appear in their `derive` expressions."""
        derive_sql = " ".join(
            spec.derive.lower()
            for spec in self.contract.derived_columns
            if spec.name in columns
        )
        return {
            *columns,
            *(name for name in self.typed.columns if name.lower() in derive_sql),
        }


def conformed_types(raw_types: Mapping[str, str], contract: Contract) -> dict[str, str]:
    """Return the column names and types produced by conforming the given raw schema."""
    specs_to_normalize = _get_specs_to_normalize(raw_types, contract)
    return {
        **raw_types,
        **{
            spec.name: to_spark_type(spec.type)
            for spec in [*specs_to_normalize, *contract.derived_columns]
        },
        **{
            raw_column_name(spec.name): raw_types[spec.name]
            for spec in specs_to_normalize
        },
    }


def business_columns(source_columns: Sequence[str], contract: Contract) -> list[str]:
    """Return a silver table's consumer-facing columns: source columns followed by derived columns."""
    return [*source_columns, *(spec.name for spec in contract.derived_columns)]


def collapse(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Aggregate each snapshot to one raw row per key, if the contract declares `collapse` aggregates."""
    agg_functions = {
        spec.name: spec.collapse for spec in contract.columns if spec.collapse
    }
    if not agg_functions:
        return raw_df
    keys = [*contract.key, "ingestion_ts"]
    agg_exprs = [
        call_function(agg_functions.get(name, "max"), quoted(name)).alias(name)
        for name in raw_df.columns
        if name not in keys
    ]
    return raw_df.groupBy(*keys).agg(*agg_exprs).select(*map(quoted, raw_df.columns))


def _get_specs_to_normalize(
    raw_types: Mapping[str, str], contract: Contract
) -> list[ColumnSpec]:
    source_specs = [spec for spec in contract.columns if not spec.derive]
    if missing := [spec.name for spec in source_specs if spec.name not in raw_types]:
        raise ValueError(f"{contract.asset} needs the source columns {missing}")
    return [
        spec
        for spec in source_specs
        if spec.case or raw_types[spec.name] != to_spark_type(spec.type)
    ]


@built_once
def _normalize_column(spec: ColumnSpec, raw_type: str) -> Column:
    raw_column = as_column(raw_column_name(spec.name))
    if spec.case:
        return CASE_FUNCTIONS[spec.case](raw_column)
    if raw_type == "string":
        return parse_as(
            (
                normalize_decimal_separator(raw_column)
                if spec.decimal_comma
                else raw_column
            ),
            spec.type,
        )
    return raw_column.try_cast(to_spark_type(spec.type))
