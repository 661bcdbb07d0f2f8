"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables, so it works on any file system and failed tasks leave no partial output:

    shards/   One row per shard: `part`, `offset` (token offset within the part), `n_tokens`, `doc_ids`, `doc_lengths`,
              and its grammar as little-endian unsigned integers: four bytes per value for `alphabet` and `lengths`,
              and `symbol_bytes` per value for `rules` and `sequence`.
    parts/    One row per `part`, the range partition of documents written by one task: its `part_start` in the stream
              and its `part_tokens`. This table is written last and marks the store as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64

from assaylake.llm.pair_grammar import Grammar
from assaylake.llm.tasks import lengths_to_offsets, rebatch, ship_library
from assaylake.llm.token_encoder import TOKEN_ID_DTYPE, encoder_for

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        **dict.fromkeys(("alphabet", "rules", "lengths", "sequence"), pa.binary()),
    }
)
_SHARD_DDL = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, symbol_bytes int, "
    "alphabet binary, rules binary, lengths binary, sequence binary"
)
_SHARDS_PER_FILE = 16


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: Path | str,
        end_id: int,
        shard_bytes: int = 2**21,
    ) -> None:
        """Tokenize each text using a `tokenizers` JSON file, append `end_id`, and write the results in `doc_id` order.

        Each shard holds whole documents, about `shard_bytes` of text in total. Every row is a document, and null text
        is treated as empty. Null ids sort first, and ties are broken by a hash of the text. Other columns are ignored.
        Empty input produces an empty store. The directory must not already contain a store.
        """
        ship_library(self.spark)
        tokenizer_broadcast = self.spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for batch in rebatch(batches, "text", shard_bytes):
                ids, lengths = encoder_for(tokenizer_broadcast.value).encode(
                    batch["text"]
                )
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                position_fields = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    "n_tokens": len(ids),
                }
                doc_fields = {
                    "doc_ids": batch["doc_id"].to_pylist(),
                    "doc_lengths": lengths + 1,
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        position_fields
                        | doc_fields
                        | _serialize_grammar(Grammar.of(ids))
                    ],
                    _SHARD_SCHEMA,
                )
                offset += len(ids)

        sort_keys = col("doc_id"), xxhash64("text")
        texts = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
            *sort_keys
        )
        shards = texts.sortWithinPartitions(*sort_keys).mapInArrow(
            build_shards, _SHARD_DDL
        )
        shards.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(
            f"{self.path}/shards"
        )

        parts = (
            self._stored_shards()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("part_tokens"))
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col(
            "part_tokens"
        )
        parts.withColumn("part_start", part_start).write.parquet(f"{self.path}/parts")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`, including the end id."""
        return self._per_document(
            "ids array<long>", pa.list_(pa.int64()), lambda ids: ids.astype(np.int64)
        )

    def checksums(self) -> DataFrame:
        """Return the same rows as `documents` with `ids` replaced by their CRC-32, `ids_crc32`, for auditing a store."""
        return self._per_document(
            "ids_crc32 long",
            pa.int64(),
            lambda ids: zlib.crc32(ids.astype(TOKEN_ID_DTYPE, copy=False)),
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in `[start, stop)`, returning one row of `start` and `ids` per overlapping shard."""

        def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                ids = (
                    _deserialize_grammar(shard)
                    .expand(start - shard["start"], stop - shard["start"])
                    .astype(np.int64)
                )
                yield pa.record_batch(
                    {"start": [max(start, shard["start"])], "ids": [ids]}
                )

        def filter_overlapping(
            df: DataFrame, start_col: str, length_col: str
        ) -> DataFrame:
            return df.filter(
                greatest(start_col, lit(start))
                < least(col(start_col) + col(length_col), lit(stop))
            )

        min_part, max_part = (
            filter_overlapping(self._parts(), "part_start", "part_tokens")
            .agg(F.min("part"), F.max("part"))
            .first()
        )
        shards = filter_overlapping(
            self._shards().filter(col("part").between(min_part, max_part)),
            "start",
            "n_tokens",
        )
        return shards.mapInArrow(decode_range, "start long, ids array<long>")

    def _per_document(
        self,
        column_ddl: str,
        arrow_type: pa.DataType,
        transform: Callable[[np.ndarray], object],
    ) -> DataFrame:
        def decode_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                ids, offsets = _deserialize_grammar(shard).expand(), lengths_to_offsets(
                    shard["doc_lengths"]
                )
                values = pa.array(
                    [
                        transform(ids[start:stop])
                        for start, stop in pairwise(offsets.tolist())
                    ],
                    arrow_type,
                )
                columns = [
                    pa.array(shard["doc_ids"], pa.int64()),
                    shard["start"] + offsets[:-1],
                    np.diff(offsets),
                    values,
                ]
                yield pa.record_batch(
                    columns,
                    names=["doc_id", "start", "n_tokens", column_ddl.split()[0]],
                )

        return self._shards().mapInArrow(
            decode_documents, f"doc_id long, start long, n_tokens long, {column_ddl}"
        )

    def _shards(self) -> DataFrame:
        """Return the shards with their `start` offsets. The parts table has one row per write task, so it is broadcast."""
        ship_library(self.spark)
        shards = self._stored_shards().join(broadcast(self._parts()), "part")
        return shards.withColumn("start", col("part_start") + col("offset"))

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_DDL).parquet(f"{self.path}/shards")

    def _parts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _serialize_grammar(grammar: Grammar) -> dict[str, bytes | int]:
    symbol_dtype = np.min_scalar_type(
        len(grammar.alphabet) + len(grammar.rules)
    ).newbyteorder("<")
    return {
        "symbol_bytes": symbol_dtype.itemsize,
        "alphabet": grammar.alphabet.astype(TOKEN_ID_DTYPE).tobytes(),
        "rules": grammar.rules.astype(symbol_dtype).tobytes(),
        "lengths": grammar.lengths.astype(TOKEN_ID_DTYPE).tobytes(),
        "sequence": grammar.sequence.astype(symbol_dtype).tobytes(),
    }


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        alphabet=np.frombuffer(shard["alphabet"], TOKEN_ID_DTYPE),
        rules=np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        lengths=np.frombuffer(shard["lengths"], TOKEN_ID_DTYPE),
        sequence=np.frombuffer(shard["sequence"], symbol_dtype),
    )
