"""The contract data model. Validation runs on construction, so an invalid contract cannot be created."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Any

from assaylake.functions.columns import to_ddl
from assaylake.functions.parsing import to_spark_type
from assaylake.functions.text import CASE_FUNCTIONS

CRITICAL = "critical"
WARNING = "warning"


class ContractError(ValueError):
    """Raised when a contract is incomplete or inconsistent."""


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column and the transforms that produce it from the source.

    `case` normalizes letter case, `derive` is a SQL expression over the typed columns, and `collapse` names the
    aggregate that reduces a snapshot to one row per key. `decimal_comma` also accepts numbers such as "1.299,00".
    """

    name: str
    type: str
    nullable: bool = True
    case: str | None = None
    derive: str | None = None
    collapse: str | None = None
    decimal_comma: bool = False

    def __post_init__(self) -> None:
        if self.case is not None and self.case not in CASE_FUNCTIONS:
            raise ContractError(f"column {self.name!r} has unknown case {self.case!r}")


@dataclass(frozen=True)
class HardRule:
    """A row-level rule. Rows matching the SQL `condition` are quarantined with the given `reason`."""

    reason: str
    condition: str


@dataclass(frozen=True)
class Check:
    """A table-level data quality check. `mostly` is the minimum fraction of evaluated rows that must pass."""

    id: str
    kind: str
    severity: str
    rationale: str
    mostly: float = 1.0
    arguments: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.severity not in (CRITICAL, WARNING):
            raise ContractError(
                f"check {self.id!r} has unknown severity {self.severity!r}"
            )
        if not 0 <= self.mostly <= 1:
            raise ContractError(f"check {self.id!r} needs mostly between 0 and 1")


@dataclass(frozen=True)
class Contract:
    layer: str
    table: str
    owner: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    hard_rules: tuple[HardRule, ...] = ()
    checks: tuple[Check, ...] = ()
    description: str = ""

    def __post_init__(self) -> None:
        if not self.columns:
            raise ContractError("no columns are declared")
        _validate_unique_names("column", self.column_names)
        _validate_unique_names("hard rule", (rule.reason for rule in self.hard_rules))
        _validate_unique_names("check", (check.id for check in self.checks))
        if undeclared_keys := [
            name for name in self.key if name not in self.column_names
        ]:
            raise ContractError(f"key columns {undeclared_keys} are not declared")

    @property
    def asset(self) -> str:
        return f"{self.layer}.{self.table}"

    @property
    def suite_name(self) -> str:
        return f"{self.layer}_{self.table}_suite"

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def derived_columns(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.derive]

    @property
    def schema(self) -> str:
        """The declared columns as a Spark DDL schema."""
        return to_ddl(
            {column.name: to_spark_type(column.type) for column in self.columns}
        )


def _validate_unique_names(label: str, names: Iterable[str]) -> None:
    for name, count in Counter(names).items():
        if count > 1:
            raise ContractError(f"{label} {name!r} is declared twice")
