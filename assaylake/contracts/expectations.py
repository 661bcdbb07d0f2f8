"""Support for contracts with Great Expectations-style checks, so teams can use their existing files unchanged.

These files have `metadata`, `schema` and `quality` sections, and define each check with a `type` and `kwargs`.
"""

from __future__ import annotations

from typing import Any

# Maps expectation types to check kinds.
_CHECK_KIND_MAP = {
    "ExpectTableRowCountToBeBetween": "row_count",
    "ExpectColumnValuesToNotBeNull": "not_null",
    "ExpectColumnValuesToBeUnique": "unique",
    "ExpectCompoundColumnsToBeUnique": "compound_unique",
    "ExpectColumnValuesToBeBetween": "between",
    "ExpectColumnValuesToBeInSet": "in_set",
    "ExpectColumnPairValuesAToBeGreaterThanB": "pair_order",
    "ExpectColumnValuesToMatchRegex": "matches",
    "ExpectColumnMeanToBeBetween": "mean",
}

# Maps expectation kwargs to check argument names.
_ARGUMENT_NAME_MAP = {
    "min_value": "at_least",
    "max_value": "at_most",
    "value_set": "values",
    "column_A": "column",
    "column_B": "above",
    "regex": "pattern",
}

# Maps `ignore_row_if` values to `skip_nulls` values.
_NULL_POLICY_MAP = {
    "either_value_is_missing": "any",
    "any_value_is_missing": "any",
    "both_values_are_missing": "all",
    "all_values_are_missing": "all",
    "neither": "never",
    "never": "never",
}

# Maps `metadata` keys to contract fields.
_METADATA_KEY_MAP = {
    "catalog_schema": "layer",
    "table": "table",
    "owner": "owner",
    "description": "description",
    "natural_key": "key",
}


def convert_expectation_suite(document: dict[str, Any]) -> dict[str, Any]:
    """Convert an expectation suite to the native contract format, omitting the audit columns added by the loaders."""
    quality = document.get("quality") or {}
    return {
        "version": document.get("version"),
        **{
            _METADATA_KEY_MAP[name]: value
            for name, value in (document["metadata"] or {}).items()
            if name in _METADATA_KEY_MAP
        },
        "columns": [
            column
            for column in document.get("schema") or ()
            if not column.get("name", "").startswith("_")
        ],
        "hard_rules": quality.get("hard_rules") or [],
        "checks": [
            _expectation_to_check(expectation)
            for expectation in quality.get("expectations") or ()
        ],
    }


def _expectation_to_check(expectation: dict[str, Any]) -> dict[str, Any]:
    check = {
        name: expectation[name]
        for name in ("id", "severity", "rationale")
        if name in expectation
    }
    if "type" in expectation:
        check["kind"] = _CHECK_KIND_MAP.get(expectation["type"], expectation["type"])
    if check.get("kind") == "pair_order":
        check["skip_nulls"] = "all"
    for name, value in (expectation.get("kwargs") or {}).items():
        if name == "ignore_row_if":
            check["skip_nulls"] = _NULL_POLICY_MAP.get(value, value)
        else:
            check[_ARGUMENT_NAME_MAP.get(name, name)] = value
    return check
