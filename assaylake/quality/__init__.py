"""Quality gates: evaluate a contract's checks on a table, then record and enforce the result."""
