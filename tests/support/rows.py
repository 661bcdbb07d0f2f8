"""Raw row factories with sensible defaults, so tests only specify the relevant fields. All values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame

from assaylake.sources.feeds import Source
from tests.support.frames import parse_timestamp, create_df


def make_order(
    order_id: str | None = "o1", loaded: str = "2024-01-01", **values: str | None
) -> dict:
    defaults = {
        "customer_id": "c1",
        "order_status": "created",
        "order_purchase_timestamp": "2024-01-01 10:00:00",
    }
    return make_raw_row(loaded, **{"order_id": order_id} | defaults | values)


def item(
    order_id: str | None = "o1",
    number: str = "1",
    loaded: str = "2024-01-01",
    **values: str | None,
) -> dict:
    defaults = {
        "product_id": "p1",
        "seller_id": "s1",
        "shipping_limit_date": "2024-01-04",
        "price": "10.00",
    }
    return make_raw_row(
        loaded, **{"order_id": order_id, "order_item_id": number} | defaults | values
    )


def make_payment(
    order_id: str | None = "o1", loaded: str = "2024-01-01", **values: str | None
) -> dict:
    defaults = {
        "payment_sequential": "1",
        "payment_type": "boleto",
        "payment_value": "10.00",
    }
    return make_raw_row(loaded, **{"order_id": order_id} | defaults | values)


def make_review(
    review_id: str | None = "r1", loaded: str = "2024-01-01", **values: str | None
) -> dict:
    defaults = {
        "order_id": "o1",
        "review_score": "5",
        "review_creation_date": "2024-01-15",
    }
    return make_raw_row(loaded, **{"review_id": review_id} | defaults | values)


def make_raw_row(loaded: str = "2024-01-01", **values: object) -> dict:
    """Build a raw row for any source with the given ingestion timestamp. Unspecified columns are null."""
    return {"ingestion_ts": parse_timestamp(loaded), "source_file": "a.csv"} | values


def raw(source: Source, rows: Iterable[dict]) -> DataFrame:
    return create_df(rows, source.raw_schema)


def write_file(path: Path | str, *lines: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(f"{line}\n" for line in lines).encode())


def header(source: Source) -> str:
    return ",".join(source.columns)


def data_files(folder: str) -> set[str]:
    """Return the relative paths of all CSV and Parquet files under `folder`."""
    paths = (
        path for path in Path(folder).rglob("*") if path.suffix in (".csv", ".parquet")
    )
    return {str(path.relative_to(folder)) for path in paths}
