"""Small archives built for tests. All IDs, comments and malformed values are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from assaylake.contracts import load_contract
from assaylake.functions.columns import to_ddl
from assaylake.operators.conform import conformed_types
from assaylake.sources.csv_files import CSV_FILE_SCHEMA
from assaylake.sources.feeds import (
    DIMENSIONS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SOURCES,
    Source,
)
from assaylake.tables import GATE_RUN_SCHEMA
from tests.support.frames import create_arrow_table, parse_timestamp

SCHEMAS = {
    **{source.raw_table: source.raw_schema for source in SOURCES},
    "landing_files": f"feed string, {CSV_FILE_SCHEMA}",
    "gate_runs": GATE_RUN_SCHEMA,
    "stored_silver_orders": to_ddl(
        conformed_types(ORDERS.types, load_contract("silver", ORDERS.silver_table))
    ),
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, l_extendedprice double,
                   l_discount double, l_returnflag string, l_linestatus string""",
}

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "\t",
        "null",
        "\\N",
        "#note",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "it's",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "cr\ronly",
        "\n",
        " padded ",
        "\ufeffmark",
        "ação 😀",
        "～",
        "${x}",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "2024-02-30 10:00:00",
        "2024-13-01",
        "2024-06-05 24:00:00",
        "05/06/2024",
        "0000-00-00",
    ),
    *(
        "2024-06-05",
        " 2024-06-05 10:00:00\t",
        "2024-06-05T10:00:00.5",
        "2024-06-30 23:59:59.999999",
    ),
]
EDGE_CASE_INTS = [
    None,
    "",
    " ",
    "n/a",
    "7.9",
    "1.0",
    "01",
    "+2",
    " 3 ",
    "-1",
    "0",
    "101",
    "2147483647",
    "2147483648",
    "٣",
]
EDGE_CASE_AMOUNTS = [
    *(None, "", "n/a", "12,90", "NaN", ".", "-", "99999999.995", "123456789012"),
    *(" 7.005 ", "-7.005", ".5", "5.", "+1", "0", "-0.001", "99999999.99", "100000.01"),
]
CITIES = [
    "sao paulo",
    "SÃO PAULO",
    "são  paulo ",
    "Sao Paulo",
    "xoré-açu",
    "xore acu",
    "d'oeste",
    "",
    " ",
    None,
]
STATES = ["SP", "sp", "RJ", "Mg", "SP ", "XX", "unknown", "", None]
STATUSES = [
    "created",
    "APPROVED",
    "invoiced",
    "Shipped",
    "delivered",
    "DELIVERED",
    "canceled",
    "lost",
    "shipped ",
]
PAYMENT_TYPES = [
    "credit_card",
    "CREDIT_CARD",
    "boleto",
    "voucher",
    "pix",
    "unknown",
    " boleto",
    "",
    None,
]


def write_archive(folder: Path, **tables: Sequence[Sequence | dict]) -> str:
    """Write a Parquet archive with the given rows, leaving all other tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def create_duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


class DirtyRowGenerator:
    """Generate dirty rows with skewed, low-cardinality keys: one hot key holds about a third of each table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.loads = [self._time() for _ in range(60)] + [
            parse_timestamp("2024-07-01"),
            parse_timestamp("2024-03-10 02:30:00.25"),
        ]
        self.snapshots = [
            parse_timestamp("2024-03-10 02:30:00"),
            parse_timestamp("2024-05-01"),
            parse_timestamp("2024-05-01 00:00:00.5"),
            parse_timestamp("2024-08-01"),
        ]

    def tables(self, size: int = 240) -> dict[str, list[dict]]:
        factories = {
            source.raw_table: lambda source=source: self.raw_row(source)
            for source in SOURCES
        }
        factories |= {
            "gate_runs": self.gate_run,
            "lineitem": self.line_item,
            "stored_silver_orders": self.stored_order,
        }
        tables = {
            name: self._with_repeats(make_row, size)
            for name, make_row in factories.items()
        }
        return tables | {
            "landing_files": [self.landing_file(file_index) for file_index in range(40)]
        }

    def raw_row(self, source: Source) -> dict:
        ingestion_ts = self.random.choice(
            self.snapshots if source in DIMENSIONS else self.loads
        )
        metadata = {
            "ingestion_ts": ingestion_ts,
            "source_file": self.random.choice(["a.csv", "b.csv"]),
        }
        return {name: self._cell(name) for name in source.columns} | metadata

    def gate_run(self) -> dict:
        choice = self.random.choice
        payload = json.dumps(
            {
                "suite_name": "suite",
                "results": [self._logged_check() for _ in range(choice([0, 2, 4]))],
            }
        )
        return {
            "run_ts": choice(self.loads),
            "tool": "gate",
            "asset": choice(["silver.a", "silver.a", "Silver.a", "gold.b"]),
            "overall_success": choice([True, False]),
            "n_critical_failed": choice([0, 0, 1, 2]),
            "n_warning_failed": choice([0, 1]),
            "payload": self._mostly(
                payload,
                [payload[:-2], payload[:40], payload + "}", "", "{}", "[]", "null"],
            ),
        }

    def stored_order(self) -> dict:
        fields = {name: self._cell(name) for name in ("customer_id", "order_status")}
        return fields | {"order_id": self._cell("order_id") or "never sent"}

    def line_item(self) -> dict:
        choice = self.random.choice
        return {
            "l_orderkey": choice(range(40)),
            "l_partkey": choice([1, 2, 3, None]),
            "l_linenumber": choice([1, 2, 3, 4, None]),
            "l_quantity": choice([10.0, 25.0, 40.0, None]),
            "l_extendedprice": choice([25.0, 900.0, None]),
            "l_discount": choice([0.0, 0.05, 0.08, 0.09, None]),
            "l_returnflag": choice(["A", "N", "r", None]),
            "l_linestatus": choice(["O", "F", "o", "OF", "O\n", "", None]),
        }

    def landing_file(self, file_index: int) -> dict:
        source = self.random.choice([PAYMENTS, REVIEWS])
        columns = [
            *source.columns,
            *self.random.sample(
                ["currency_code", "terminal_code", "Order_id"], file_index // 14
            ),
        ]
        if self.random.random() < 0.3:
            columns = self.random.sample(columns, len(columns) - 1)
        buffer = io.StringIO()
        line_sep = self.random.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, lineterminator=line_sep)
        writer.writerow(columns)
        for _ in range(self.random.choice([0, 1, 3, 6])):
            fields = [self._cell(name) for name in columns]
            writer.writerow(
                self._mostly(fields, [fields[:2], [*fields, "surplus"], []])
            )
        csv_text = buffer.getvalue()
        return {
            "feed": source.name,
            "file_path": f"{source.name}/batch_{file_index % 5:04d}/{file_index}.csv",
            "landed_at": self.loads[0] + dt.timedelta(days=file_index // 3),
            "csv_text": self._mostly(
                csv_text,
                ["", line_sep, line_sep + csv_text, csv_text.removesuffix(line_sep)],
            ),
        }

    def _cell(self, column: str) -> str | float | None:
        choice = self.random.choice
        uniform = self.random.uniform
        if column.endswith(("_date", "_timestamp", "_at")):
            return self._mostly(str(self._time()), EDGE_CASE_TIMESTAMPS)
        if column.endswith(
            (
                "item_id",
                "sequential",
                "installments",
                "score",
                "lenght",
                "_qty",
                "_g",
                "_cm",
            )
        ):
            return self._mostly(str(choice([1, 1, 2, 3, 4, 5])), EDGE_CASE_INTS)
        if column.endswith(("price", "_value")):
            return self._mostly(
                choice(
                    ["10.00", "20", "20.00", "30.5", "400", f"{uniform(1, 99):.3f}"]
                ),
                EDGE_CASE_AMOUNTS,
            )
        if column.endswith(("_lat", "_lng")):
            return self._mostly(
                uniform(-30, -10) if column.endswith("_lat") else uniform(-60, -40),
                [None, 0.0, 95.0],
            )
        if column.endswith(("_id", "_prefix", "category_name")):
            num_keys = (
                40
                if column
                in ("order_id", "review_id", "customer_id", "customer_unique_id")
                else 8
            )
            key = 0 if self.random.random() < 1 / 3 else choice(range(num_keys))
            return self._mostly(f"{key:05d}", [None, *EDGE_CASE_STRINGS[:12]])
        values_by_suffix = {
            "city": CITIES,
            "state": STATES,
            "status": [*STATUSES, *STATUSES, "", None],
            "type": PAYMENT_TYPES,
            "english": ["toys", "books", "all", "unknown", "", None],
        }
        return choice(
            values_by_suffix.get(column.rpartition("_")[2], EDGE_CASE_STRINGS)
        )

    def _logged_check(self) -> dict:
        metrics = {
            "observed_value": [0, 7],
            "element_count": [0, 50],
            "unexpected_count": [0, 3],
        }
        return {
            "success": self.random.choice([True, False]),
            "expectation_config": {
                "type": "between",
                "kwargs": self._some(
                    {
                        "column": ["price", ""],
                        "column_list": [["a", "b"], []],
                        "mostly": [0.9],
                    }
                ),
                "meta": self._some(
                    {
                        "id": ["one", "two"],
                        "severity": ["critical", "CRITICAL", "warning"],
                    }
                ),
            },
            "result": self._some(
                metrics | {"exception_info": ["", "0", "no such column"]}
            ),
        }

    def _with_repeats(self, make_row: Callable[[], dict], size: int) -> list[dict]:
        rows = [make_row() for _ in range(size)]
        redelivered = [
            row | {"ingestion_ts": other.get("ingestion_ts")}
            for row, other in zip(rows[:12], rows[12:24])
        ]
        return rows + self.random.choices(rows, k=size // 10) + redelivered

    def _time(self) -> dt.datetime:
        return parse_timestamp("2024-03-01") + dt.timedelta(
            hours=6 * self.random.randrange(4 * 180)
        )

    def _mostly(self, default: object, edge_cases: Sequence) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.15 else default
        )

    def _some(self, fields: Mapping[str, Sequence]) -> dict:
        return {
            name: self.random.choice(choices)
            for name, choices in fields.items()
            if self.random.random() < 0.75
        }
