"""Plain DuckDB SQL that states what a query returns, with no regard for scale. The tests compare the two.

A query's statement is `sql/<function name>.sql` beside its module. In it, `@name` stands for the fragment `name.sql`
in this folder, and `@name{text}` also puts `text` in place of that fragment's `$1`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"@(\w+)(?:\{([^{}]*)\})?")
_COMMENT_LINE = re.compile(r"^\s*--.*\n", re.MULTILINE)


def get_sql_definition(query: Callable[..., object]) -> str | None:
    """The statement for a query function, over views named like the archive's tables; None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand(path.read_text(encoding="utf-8")) if path.exists() else None


def expand(sql: str) -> str:
    """Put the fragments into a statement."""

    def fragment(match: re.Match[str]) -> str:
        text = _COMMENT_LINE.sub(
            "", (_FRAGMENTS_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        )
        return expand(text.strip().replace("$1", match[2] or ""))

    return _PLACEHOLDER.sub(fragment, sql)
