"""Silver inputs shared across marts: computed once and joined on numeric surrogate keys instead of long string IDs."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when, xxhash64

from assaylake.operators.conform import business_columns, collapse
from assaylake.operators.frames import union_all
from assaylake.session import stage
from assaylake.sources.feeds import SOURCES, Source
from assaylake.tables import Tables

logger = logging.getLogger(__name__)


class _SilverView(Tables):
    """Base class for `Tables` wrappers that override how silver is read."""

    def __init__(self, tables: Tables) -> None:
        super().__init__(tables.spark, tables.contracts)
        self.tables = tables

    def raw(self, source: Source) -> DataFrame:
        return self.tables.raw(source)

    def gate_runs(self) -> DataFrame:
        return self.tables.gate_runs()


class StagedSilver(_SilverView):
    """Computes each silver table's business columns from raw rows on first access and stages them for reuse."""

    def __init__(self, tables: Tables) -> None:
        super().__init__(tables)
        self._staged: dict[Source, DataFrame] = {}
        self._locks = {source: threading.Lock() for source in SOURCES}

    def silver(self, source: Source, *columns: str) -> DataFrame:
        with self._locks[source]:
            if source not in self._staged:
                contract = self.contract(source)
                batch = self.conformed(source, collapse(self.raw(source), contract))
                latest_df = batch.current(
                    *business_columns(source.columns, contract), sifted=True
                )
                self._staged[source] = stage(latest_df, dense=True)
        return self._staged[source].select(*(columns or ["*"]))


class SurrogateKeySilver(_SilverView):
    """Replaces the `ids` columns with surrogate keys, for queries that join, group or count them but never output them.

    Results are exact for ID columns that pass `surrogate_keys_are_unique`.
    """

    def __init__(self, tables: Tables, ids: Iterable[str]) -> None:
        super().__init__(tables)
        self.ids = frozenset(ids)

    def silver(self, source: Source, *columns: str) -> DataFrame:
        df = self.tables.silver(source, *columns)
        return df.withColumns(
            {name: _number(name) for name in df.columns if name in self.ids}
        )


def surrogate_keys_are_unique(tables: Tables, column: str) -> bool:
    """Return True only if the ID column is verified to have no hash collisions across all silver tables that have it."""
    try:
        distinct_ids = union_all(
            tables.silver(source, column)
            for source in SOURCES
            if column in source.columns
        ).distinct()
        return (
            not distinct_ids.groupBy(_number(column))
            .count()
            .filter(col("count") > 1)
            .count()
        )
    except Exception:
        # An unreadable table must fail only the marts that depend on it.
        logger.exception("%s could not be checked, so it is joined as text", column)
        return False


def _number(column: str) -> Column:
    return when(isnotnull(column), xxhash64(column))
