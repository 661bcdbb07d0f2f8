"""Discover and load contract files stored as `<folder>/<layer>/<table>.yml`."""

from __future__ import annotations

import copy
from functools import lru_cache
from pathlib import Path
from typing import Any

import yaml

from assaylake.contracts.expectations import convert_expectation_suite
from assaylake.contracts.model import (
    Check,
    ColumnSpec,
    Contract,
    ContractError,
    HardRule,
)

BUNDLED_CONTRACTS = Path(__file__).parent
FORMAT_VERSION = 1

_CHECK_FIELDS = ("id", "kind", "severity", "rationale")
_EXTENSIBLE_LISTS = ("columns", "hard_rules", "checks")
_TRANSFORM_FIELDS = ("case", "derive", "collapse")

# The cache is keyed by file content, so edits take effect immediately.
_parse_yaml = lru_cache(maxsize=256)(yaml.safe_load)


def load_contract(
    layer: str, table: str, folder: Path | str = BUNDLED_CONTRACTS
) -> Contract:
    return read_contract(Path(folder) / layer / f"{table}.yml")


def list_contracts(
    layer: str, folder: Path | str = BUNDLED_CONTRACTS
) -> list[Contract]:
    """Return all contracts for a layer, sorted by table name."""
    return [read_contract(path) for path in sorted(Path(folder).glob(f"{layer}/*.yml"))]


def read_contract(path: Path | str) -> Contract:
    """Read a contract file. With `extends`, its columns, hard rules and checks are appended to the base contract's."""
    try:
        return parse_contract(_load_document(Path(path)))
    except ContractError as error:
        raise ContractError(f"{path}: {error}") from None


def parse_contract(document: dict[str, Any]) -> Contract:
    """Build a contract from parsed YAML. Unknown fields are rejected so that a typo cannot silently disable rules."""
    fields = dict(document)
    if (version := fields.pop("version", None)) != FORMAT_VERSION:
        raise ContractError(f"version must be {FORMAT_VERSION}, not {version!r}")
    try:
        fields["key"] = tuple(fields.get("key") or ())
        fields["columns"] = tuple(
            ColumnSpec(**entry) for entry in fields.get("columns") or ()
        )
        fields["hard_rules"] = tuple(
            HardRule(**entry) for entry in fields.get("hard_rules") or ()
        )
        fields["checks"] = tuple(
            _parse_check(entry) for entry in fields.get("checks") or ()
        )
        return Contract(**fields)
    except TypeError as error:
        raise ContractError(f"missing or unknown field: {error}") from None


def _parse_check(entry: dict[str, Any]) -> Check:
    arguments = dict(entry)
    check_fields = {
        name: arguments.pop(name)
        for name in (*_CHECK_FIELDS, "mostly")
        if name in arguments
    }
    return Check(**check_fields, arguments=arguments)


def _load_document(path: Path) -> dict[str, Any]:
    document = copy.deepcopy(_parse_yaml(path.read_text(encoding="utf-8")))
    if not isinstance(document, dict):
        raise ContractError("the file must hold a mapping")
    if "metadata" in document:
        return _with_bundled_transforms(convert_expectation_suite(document))
    if "extends" not in document:
        return document
    base = _load_document(path.parent / document.pop("extends"))
    return (
        base
        | document
        | {
            name: base.get(name, []) + document.get(name, [])
            for name in _EXTENSIBLE_LISTS
        }
    )


def _with_bundled_transforms(document: dict[str, Any]) -> dict[str, Any]:
    """Add column transforms from the table's bundled contract, since the expectation format cannot express them."""
    bundled_path = (
        BUNDLED_CONTRACTS / str(document.get("layer")) / f"{document.get('table')}.yml"
    )
    transforms = {
        column["name"]: {
            name: column[name] for name in _TRANSFORM_FIELDS if name in column
        }
        for column in (
            _load_document(bundled_path)["columns"] if bundled_path.exists() else ()
        )
    }
    return document | {
        "columns": [
            transforms.get(column.get("name"), {}) | column
            for column in document["columns"]
        ]
    }
