"""Data contracts: the single source of truth for a table's key, column types, hard rules and checks."""

from assaylake.contracts.loader import (
    BUNDLED_CONTRACTS,
    list_contracts,
    load_contract,
    parse_contract,
    read_contract,
)
from assaylake.contracts.model import (
    CRITICAL,
    WARNING,
    Check,
    ColumnSpec,
    Contract,
    ContractError,
    HardRule,
)

__all__ = [
    "BUNDLED_CONTRACTS",
    "CRITICAL",
    "WARNING",
    "Check",
    "ColumnSpec",
    "Contract",
    "ContractError",
    "HardRule",
    "list_contracts",
    "load_contract",
    "parse_contract",
    "read_contract",
]
