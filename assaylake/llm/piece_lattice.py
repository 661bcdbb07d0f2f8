"""SentencePiece segmentation lattice for a batch of texts, with exact backward probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from assaylake.llm.tasks import (
    byte_lengths,
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    run_starts,
)

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class Vocabulary:
    """A SentencePiece model's pieces as bytes, with their log probabilities and a trie over them.

    Unigram models provide probabilities directly. BPE models only rank their pieces, so a Zipf distribution is assumed.
    `joins` indicates, for each byte pair, whether it occurs within any piece.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(model)))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError("the SentencePiece model must have byte fallback")
        is_special = np.any(
            [
                model.is_byte(ids),
                model.is_control(ids),
                model.is_unknown(ids),
                model.is_unused(ids),
            ],
            0,
        )
        pieces = {
            id_: model.id_to_piece(id_).replace(SPACE_MARK, " ")
            for id_ in np.flatnonzero(~is_special).tolist()
        }
        surfaces = [pieces.get(id_, "").encode() for id_ in ids]
        for byte, id_ in enumerate(self.byte_ids):
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.sizes = byte_lengths(self._surfaces).astype(np.int32)
        self.is_character = np.array([len(pieces.get(id_, "")) == 1 for id_ in ids])
        self.log_probs = _log_probabilities(np.array(model.get_score(ids)), is_special)
        self._prefix = self.normalise("a").removesuffix(b"a")

        self.joins = np.zeros(256 * 256, bool)
        self.joins[
            [
                left * 256 + right
                for id_ in pieces
                for left, right in pairwise(surfaces[id_])
            ]
        ] = True

        transitions: dict[int, int] = {}
        piece_by_state = {}
        for id_ in pieces:
            state = 0
            for byte in surfaces[id_]:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            piece_by_state[state] = id_
        self._branches = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def normalise(self, text: str) -> bytes:
        return self._model.normalize(text).replace(SPACE_MARK, " ").encode()

    def decode(self, id_lists: pa.ListArray) -> list[bytes]:
        """Decode each list of piece ids to bytes. Control ids produce no output."""
        ids = id_lists.flatten().fill_null(self._model.unk_id()).to_numpy()
        decoded = concat_bytes(self._surfaces.take(ids)).tobytes()
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(self.sizes[ids])[
            lengths_to_offsets(counts)
        ].tolist()
        return [
            decoded[start:stop].removeprefix(self._prefix)
            for start, stop in zip(offsets, offsets[1:])
        ]

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each piece length, yield the start positions and ids of matching pieces that fit in `remaining_bytes`."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            states = (
                self._branches.get_indexer(states * 256 + data[starts + length]) + 1
            )
            length += 1
            pieces = self._piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            yield starts[matched], pieces[matched]
            active = np.flatnonzero((states > 0) & (remaining_bytes[starts] > length))
            starts, states = starts[active], states[active]


def _log_probabilities(scores: np.ndarray, is_special: np.ndarray) -> np.ndarray:
    """Convert model scores to log probabilities. Byte pieces get the probability of the rarest regular piece."""
    scores = np.where(is_special, scores[~is_special].min(), scores)
    if np.any(scores != np.round(scores)):
        return scores
    ranks = np.searchsorted(np.sort(-scores[~is_special]), -scores, side="right")
    return -np.log(ranks * np.sum(1 / ranks[~is_special]))


class Lattice:
    """A segmentation lattice built once per distinct word, where words end at boundaries that no piece can span.

    Each node is a byte position in a word, with outgoing edges in `[first[node], first[node] + degree[node])`. Each
    edge has a `source` node, a `piece` id and `log_step`, its log transition probability. A path's probability is
    proportional to the product of its piece probabilities, raised to the power `alpha`.
    """

    def __init__(
        self, vocabulary: Vocabulary, texts: list[bytes], alpha: float
    ) -> None:
        self.text_edges = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_word_boundary = np.ones(len(data) + 1, bool)
        is_word_boundary[1:-1] = ~vocabulary.joins[
            data[:-1] * np.uint16(256) + data[1:]
        ]
        is_word_boundary[self.text_edges] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = split_bytes(data, word_offsets).dictionary_encode()

        word_lengths = byte_lengths(words.dictionary)
        node_offsets = lengths_to_offsets(word_lengths)
        remaining_bytes = np.repeat(node_offsets[1:], word_lengths) - np.arange(
            node_offsets[-1]
        )
        node_order = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        self._lay_edges(
            vocabulary, concat_bytes(words.dictionary), remaining_bytes, node_order
        )
        self._size = vocabulary.sizes[self.piece]
        targets = np.where(
            self._size < remaining_bytes[self.source],
            self.source + self._size,
            len(remaining_bytes),
        )
        self._weigh_edges(
            alpha * vocabulary.log_probs[self.piece],
            targets,
            remaining_bytes,
            node_order,
        )

        self._next_first = np.append(self.first, -1)[targets]
        self._word_starts, self._word_firsts = (
            word_offsets[:-1],
            self.first[node_offsets[words.indices.to_numpy()]],
        )

    def _lay_edges(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        remaining_bytes: np.ndarray,
        node_order: np.ndarray,
    ) -> None:
        """Build the edge arrays, ordered by distance from the source to the end of its word, then longest first."""
        matches = list(vocabulary.matches(data, remaining_bytes))
        needs_fallback = np.ones(len(data), bool)
        for nodes, pieces in matches:
            needs_fallback[nodes[vocabulary.is_character[pieces]]] = False
        matches.insert(
            0,
            (np.flatnonzero(needs_fallback), vocabulary.byte_ids[data[needs_fallback]]),
        )

        self.degree = np.bincount(
            np.concatenate([nodes for nodes, _ in matches]), minlength=len(data)
        )
        self.first = np.empty(len(data), np.int64)
        self.first[node_order] = lengths_to_offsets(self.degree[node_order])[:-1]
        self.source = np.repeat(node_order, self.degree[node_order])
        self.piece = np.empty(len(self.source), np.int32)
        next_slot = self.first.copy()
        for nodes, pieces in reversed(matches):
            self.piece[next_slot[nodes]] = pieces
            next_slot[nodes] += 1

    def _weigh_edges(
        self,
        weights: np.ndarray,
        targets: np.ndarray,
        remaining_bytes: np.ndarray,
        node_order: np.ndarray,
    ) -> None:
        """Run the backward pass. `log_beta` is the log total weight of all paths from a node to the end of its word."""
        log_beta = np.zeros(len(remaining_bytes) + 1)
        level_offsets = [
            *run_starts(remaining_bytes[node_order]).tolist(),
            len(remaining_bytes),
        ]
        for start, stop in zip(level_offsets, level_offsets[1:]):
            nodes = node_order[start:stop]
            first_edges = self.first[nodes]
            degrees = self.degree[nodes]
            edges = slice(first_edges[0], first_edges[-1] + degrees[-1])
            edge_totals = weights[edges] + log_beta[targets[edges]]
            log_beta[nodes] = node_totals = np.logaddexp.reduceat(
                edge_totals, first_edges - first_edges[0]
            )
            weights[edges] = edge_totals - np.repeat(node_totals, degrees)
        self.log_step = weights
        self._chance = np.exp(weights.astype(np.float32))
        self._chance[self.first + self.degree - 1] = np.inf

    def complete(self, selected_edges: np.ndarray, noise: np.ndarray) -> None:
        """Sample the rest of each text's path in place, vectorised over all words.

        `selected_edges` holds the outgoing edge at each byte position, or -1 if unset. Preset edges are followed,
        and the rest are sampled using the uniform `noise` at their position.
        """
        positions = self._word_starts
        edges = self._word_firsts.copy()
        while len(positions):
            residual = noise[positions] - self._chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self._chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            preset_edges = selected_edges[positions]
            selected_edges[positions] = edges = np.where(
                preset_edges >= 0, preset_edges, edges
            )
            next_edges = self._next_first[edges]
            unfinished = np.flatnonzero(next_edges >= 0)
            positions = positions[unfinished] + self._size[edges[unfinished]]
            edges = next_edges[unfinished]
