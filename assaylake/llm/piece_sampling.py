"""Sample distinct SentencePiece segmentations of whole texts for subword regularisation, and decode them.

Adding Gumbel noise to each segmentation's log probability and taking the top k is equivalent to sampling without
replacement (Kool, van Hoof and Welling, 2019). A* search finds the top k without enumerating the rest: each set of
segmentations in its priority queue is ranked by its maximum perturbed score, which can be sampled top-down (Maddison,
Tarlow and Minka, 2014). The lattice's backward probabilities make this bound exact, so the best set always yields a
sample. The next best score after the last sample is the threshold used to compute inclusion probabilities.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from assaylake.functions.columns import as_column
from assaylake.llm.piece_lattice import Lattice, Vocabulary
from assaylake.llm.tasks import lengths_to_offsets, rebatch, ship_library

_RESULT_DDL = "sample int, ids array<int>, n_tokens long, log_prob double, log_inclusion double, round_trip boolean"
_MAX_BATCH_BYTES = 2**20


def sample_segmentations(
    docs: DataFrame,
    model_path: Path | str,
    samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations per text, one row each, without a shuffle.

    Returns `doc_id`, `sample` (zero-based, in sampling order), the piece `ids`, `n_tokens`, the segmentation's
    `log_prob` and `log_inclusion`, and `round_trip` (whether the ids decode to the exact text). Weighting samples by
    `exp(log_prob - log_inclusion)` gives unbiased means over all segmentations. Lower `alpha` samples more uniformly.

    Sampling is seeded by `seed` and `doc_id`, so results are deterministic across partitions, retries and duplicate
    rows. A null id is treated as a regular key. If a text has too few segmentations, all are returned with inclusion
    probability 1. A null or empty text yields one empty segmentation. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    model = _broadcast_model(docs.sparkSession, model_path)

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _MAX_BATCH_BYTES):
            yield _sample_batch(_load_vocabulary(model.value), batch, samples, alpha)

    keyed = docs.select("doc_id", "text", xxhash64(lit(seed), "doc_id").alias("key"))
    return keyed.mapInArrow(
        sample_partition,
        f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, {_RESULT_DDL}",
    )


def decode_pieces(
    df: DataFrame, model_path: Path | str, ids_col: str = "ids"
) -> DataFrame:
    """Decode the piece ids in `ids_col` into a `text` column.

    A null list decodes to null. Null, unknown-piece and control ids produce no output, and invalid UTF-8 is replaced
    with U+FFFD. As in SentencePiece itself, U+2581 in the original text decodes to a space.
    """
    model = _broadcast_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        texts = [
            text_bytes.decode(errors="replace")
            for text_bytes in _load_vocabulary(model.value).decode(id_lists)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return df.withColumn("text", decode_udf(as_column(ids_col)))


def _broadcast_model(spark: SparkSession, path: Path | str) -> Broadcast[bytes]:
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _sample_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, samples: int, alpha: float
) -> pa.RecordBatch:
    """Run the searches for all texts in lockstep, so that each lattice pass produces one sample per text."""
    texts = batch["text"].fill_null("").to_pylist()
    lattice = Lattice(vocabulary, [vocabulary.normalise(text) for text in texts], alpha)
    searches = [
        _SegmentationSearch(lattice, key % 2**64) for key in batch["key"].to_pylist()
    ]
    text_spans = [
        slice(start, stop) for start, stop in pairwise(lattice.text_edges.tolist())
    ]
    noise = np.zeros(lattice.text_edges[-1], np.float32)
    for _ in range(samples):
        selected_edges = np.full(len(noise), -1, np.int32)
        active = [
            (search, span)
            for search, span in zip(searches, text_spans)
            if not search.exhausted
        ]
        for search, span in active:
            search.begin_sample(selected_edges[span], noise[span])
        lattice.complete(selected_edges, noise)
        for search, span in active:
            search.accept_sample(selected_edges[span])

    results = [
        (row, index, path)
        for row, search in enumerate(searches)
        for index, path in enumerate(search.paths)
    ]
    rows, sample_indices, paths = zip(*results)
    lengths = np.array([len(path.edges) for path in paths])
    ids = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        lattice.piece[np.concatenate([path.edges for path in paths])],
    )
    columns = {
        "doc_id": batch["doc_id"].take(list(rows)),
        "sample": pa.array(sample_indices, pa.int32()),
        "ids": ids,
        "n_tokens": lengths,
        "log_prob": [path.log_prob for path in paths],
        "log_inclusion": [
            searches[row].log_inclusion(path) for row, path in zip(rows, paths)
        ],
        "round_trip": [
            decoded == texts[row].encode()
            for row, decoded in zip(rows, vocabulary.decode(ids))
        ],
    }
    return pa.record_batch(columns)


@dataclass(frozen=True)
class _Path:
    """A segmentation's edges, their starting byte offsets, and their cumulative negative log probabilities from 0."""

    edges: np.ndarray
    places: np.ndarray
    costs: np.ndarray

    @property
    def log_prob(self) -> float:
        return 0.0 - float(self.costs[-1])


class _Branch(NamedTuple):
    """The segmentations that follow `path` for `steps` edges, and then take `edge`."""

    log_mass: float
    path: _Path
    steps: int
    edge: int


class _BranchRange(NamedTuple):
    """All branches that diverge from `path` at a step in `[first, stop)`. Most ranges are never expanded."""

    log_mass: float
    path: _Path
    first: int
    stop: int


def _get_branch_ranges(path: _Path, first: int, stop: int) -> list[_BranchRange]:
    """Return the branch range for `[first, stop)` in a list, or an empty list if the path has no branches there."""
    branch_prob = -math.expm1(path.costs[first] - path.costs[stop])
    return (
        [_BranchRange(math.log(branch_prob) - path.costs[first], path, first, stop)]
        if branch_prob > 0
        else []
    )


class _SegmentationSearch:
    """A* search state for one text. The queue entries and sampled `paths` partition the set of all segmentations."""

    def __init__(self, lattice: Lattice, key: int) -> None:
        self.paths: list[_Path] = []
        self._lattice = lattice
        self._random = np.random.default_rng(key)
        self._agenda: list[tuple[float, int, _Branch | _BranchRange]] = []
        self._arrivals = count()
        self._best: _Branch | None = None
        self._best_score = self._random.gumbel()

    @property
    def exhausted(self) -> bool:
        return self._best_score == -math.inf

    def begin_sample(self, selected_edges: np.ndarray, noise: np.ndarray) -> None:
        """Fill `noise` and preset the best branch's prefix. Its top-scoring path is a random completion of it."""
        self._random.random(dtype=np.float32, out=noise)
        if best := self._best:
            selected_edges[best.path.places[: best.steps]] = best.path.edges[
                : best.steps
            ]
            selected_edges[best.path.places[best.steps]] = best.edge

    def accept_sample(self, selected_edges: np.ndarray) -> None:
        """Record the sampled path, enqueue the rest of its branch, and select the branch for the next sample."""
        positions = np.flatnonzero(selected_edges >= 0)
        edges = selected_edges[positions]
        path = _Path(
            edges,
            positions,
            np.concatenate(([0.0], -np.cumsum(self._lattice.log_step[edges]))),
        )
        self.paths.append(path)
        self._push_below(
            self._best_score,
            _get_branch_ranges(
                path, self._best.steps + 1 if self._best else 0, len(edges)
            ),
        )
        if not self._agenda:
            self._best_score = -math.inf
            return
        negated_score, _, best = heapq.heappop(self._agenda)
        self._best_score = -negated_score
        self._best = (
            best
            if isinstance(best, _Branch)
            else self._best_branch(best, self._best_score)
        )

    def log_inclusion(self, path: _Path) -> float:
        """Return the log probability that the path's perturbed score exceeds the best unsampled score."""
        margin = path.log_prob - self._best_score
        return (
            margin
            if margin < -40
            else math.log(-math.expm1(-math.exp(min(margin, 40))))
        )

    def _best_branch(self, branch_range: _BranchRange, score: float) -> _Branch:
        """Sample the branch that attains `score`, weighted by probability mass. Enqueue the rest with lower scores."""
        lattice, (log_mass, path, first, stop) = self._lattice, branch_range
        cost = path.costs[first] - math.log1p(
            -self._random.random() * math.exp(min(log_mass + path.costs[first], 0))
        )
        steps = (
            min(
                path.costs.searchsorted(cost, "right"),
                path.costs.searchsorted(path.costs[stop]),
            )
            - 1
        )
        node = lattice.source[path.edges[steps]]
        branches = [
            _Branch(lattice.log_step[edge] - path.costs[steps], path, steps, edge)
            for edge in range(
                lattice.first[node], lattice.first[node] + lattice.degree[node]
            )
            if edge != path.edges[steps]
        ]
        *others, best = sorted(
            branches, key=lambda branch: self._random.gumbel(branch.log_mass)
        )
        self._push_below(
            score,
            [
                *_get_branch_ranges(path, first, steps),
                *others,
                *_get_branch_ranges(path, steps + 1, stop),
            ],
        )
        return best

    def _push_below(
        self, upper_bound: float, entries: Iterable[_Branch | _BranchRange]
    ) -> None:
        for entry in entries:
            negated_score = np.logaddexp(
                -upper_bound, -self._random.gumbel(entry.log_mass)
            )
            heapq.heappush(
                self._agenda, (float(negated_score), next(self._arrivals), entry)
            )
