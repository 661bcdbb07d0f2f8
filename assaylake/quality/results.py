"""Quality gate result types and their serialization for the results log."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

from assaylake.contracts import CRITICAL, WARNING, Check, Contract

TABLE_LEVEL = "(table-level)"


class GateBlockedError(Exception):
    """Raised when a critical check fails and the table must not be used downstream."""

    def __init__(self, result: GateResult) -> None:
        super().__init__(
            f"{result.contract.asset} is blocked: {'; '.join(map(str, result.failures(CRITICAL)))}"
        )
        self.result = result


@dataclass(frozen=True)
class CheckResult:
    """Result of one check. `unexpected` counts evaluated rows that failed; aggregate checks set `observed` instead."""

    check: Check
    success: bool
    evaluated: int | None = None
    unexpected: int | None = None
    observed: float | None = None
    error: str | None = None

    @property
    def column(self) -> str:
        arguments = self.check.arguments
        return (
            arguments.get("column")
            or ",".join(arguments.get("column_list", ()))
            or TABLE_LEVEL
        )

    @property
    def diagnostic(self) -> str:
        if self.error is not None:
            return self.error
        if self.unexpected is None:
            return f"observed {self.observed}"
        return f"{self.unexpected} of {self.evaluated} rows are unexpected"

    def __str__(self) -> str:
        return (
            f"{self.check.id} ({self.check.kind} on {self.column}): {self.diagnostic}"
        )

    def payload(self) -> dict[str, Any]:
        check = self.check
        metrics = {
            "observed_value": self.observed,
            "element_count": self.evaluated,
            "unexpected_count": self.unexpected,
            "exception_info": self.error,
        }
        return {
            "success": self.success,
            "expectation_config": {
                "type": check.kind,
                "kwargs": {**check.arguments, "mostly": check.mostly},
                "meta": {
                    "id": check.id,
                    "severity": check.severity,
                    "rationale": check.rationale,
                },
            },
            "result": {
                name: value for name, value in metrics.items() if value is not None
            },
        }


@dataclass(frozen=True)
class GateResult:
    contract: Contract
    row_count: int
    checks: tuple[CheckResult, ...]

    def failures(self, severity: str) -> list[CheckResult]:
        return [
            result
            for result in self.checks
            if not result.success and result.check.severity == severity
        ]

    @property
    def success(self) -> bool:
        """Whether all checks passed, including those with warning severity."""
        return all(result.success for result in self.checks)

    @property
    def blocks(self) -> bool:
        return bool(self.failures(CRITICAL))

    @property
    def status(self) -> str:
        if self.blocks:
            return "failed"
        return "passed" if self.success else "warned"

    def failure_counts(self) -> dict[str, int]:
        return {
            "n_critical_failed": len(self.failures(CRITICAL)),
            "n_warning_failed": len(self.failures(WARNING)),
        }

    def raise_if_blocked(self) -> None:
        if self.blocks:
            raise GateBlockedError(self)

    def payload(self) -> dict[str, Any]:
        results = _stringify_non_finite([result.payload() for result in self.checks])
        return {
            "success": self.success,
            "suite_name": self.contract.suite_name,
            "results": results,
        }


def _stringify_non_finite(value: Any) -> Any:
    """Recursively convert NaN and infinite values to strings, since JSON cannot represent them as numbers."""
    if isinstance(value, dict):
        return {name: _stringify_non_finite(item) for name, item in value.items()}
    if isinstance(value, list | tuple):
        return list(map(_stringify_non_finite, value))
    return (
        str(value) if isinstance(value, float) and not math.isfinite(value) else value
    )
