"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.frames import create_df

SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    "doc",
    "row",
    "result",
    "count",
    "words",
    "lines",
    "hashes",
    "bytes",
    "spans",
    "key",
    "digest",
    "block",
    "root",
    "fingerprint",
    "score",
    "similarity",
    "n_words",
    "removed_runs",
    "host",
    "path",
    "_key_hash",
    "a.b",
    "c d",
)


def generate_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a long text, a long word, duplicate rows and ids, and multibyte text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "\n".join(generate_text(seed, 20) for seed in range(1000, 2000))),
        (904, "z" * 5000),
        (905, generate_text(905, 120)),
        (905, generate_text(905, 120)),
        (906, generate_text(906, 30)),
        (906, generate_text(907, 30)),
        (None, generate_text(908, 30)),
        (None, None),
        (-7, "ÀÉ İß 語語 🙂 a\u00a0b \x00 \x01 e\u0301 It's 12 <|endoftext|>"),
    ]


def create_corpus_df(rows: Iterable[tuple], schema: str = SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each of `CLASHING_NAMES`, set to its own name."""
    return (
        create_df(rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CLASHING_NAMES})
    )


def assert_extra_columns_preserved(rows: list, *excluded_columns: str) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in CLASHING_NAMES
        if name not in excluded_columns
    )
