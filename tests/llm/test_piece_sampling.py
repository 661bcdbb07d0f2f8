from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pytest
from sentencepiece import SentencePieceProcessor

from assaylake.llm.piece_lattice import Vocabulary
from assaylake.llm.piece_sampling import decode_pieces, sample_segmentations
from assaylake.llm.queries import PIECE_MODEL, sampled_segmentations
from assaylake.llm.tasks import get_tokenizer_path
from tests.llm.support import (
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import create_df, tuples


@pytest.fixture(scope="module")
def model() -> str:
    return str(get_tokenizer_path(PIECE_MODEL))


def compute_segmentation_probabilities(
    text: str, alpha: float
) -> dict[tuple[int, ...], float]:
    model_proto = get_tokenizer_path(PIECE_MODEL).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    log_probs = Vocabulary(model_proto).log_probs

    def iter_segmentations(suffix: str) -> Iterator[tuple[int, ...]]:
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (
                piece_id := processor.piece_to_id(suffix[:length])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[length:])
                )

    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in iter_segmentations(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_short_text_yields_each_segmentation_once(model):
    probs = compute_segmentation_probabilities("the  on", alpha=0.5)
    rows = sample_segmentations(
        create_corpus_df([(1, "the  on")]), model, samples=500, alpha=0.5
    ).collect()
    assert len(rows) == len(probs)
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        probs
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_scores(model):
    probs = compute_segmentation_probabilities("an in", alpha=0.15)
    n_trials = 8000
    rows = sample_segmentations(
        create_corpus_df(with_doc_ids(["an in"] * n_trials)),
        model,
        samples=3,
        alpha=0.15,
    ).collect()
    counts = Counter((row.sample, tuple(row.ids)) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / n_trials
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert (counts[0, ids] / n_trials, counts[1, ids] / n_trials) == pytest.approx(
            (prob, second_draw_prob), abs=0.02
        )
        assert estimates[ids] == pytest.approx(prob, abs=0.015)


def test_samples_depend_on_key_and_seed_but_not_other_rows(model):
    rows = with_doc_ids(generate_text(seed // 2, 40) for seed in range(20))
    baseline = tuples(
        sample_segmentations(create_corpus_df(rows), model).filter("doc_id < 2")
    )
    assert baseline == tuples(
        sample_segmentations(create_corpus_df(rows[1::-1]), model)
    )
    assert baseline != tuples(
        sample_segmentations(create_corpus_df(rows[:2]), model, seed=1)
    )
    assert len({tuple(ids) for _, _, ids, *_ in baseline}) == 6


def test_edge_case_rows_round_trip_and_match_sentencepiece_decoding(model):
    decoded = decode_pieces(
        sample_segmentations(create_corpus_df(make_edge_case_rows()), model), model
    ).collect()
    processor = SentencePieceProcessor(model_file=model)
    assert all(
        row.round_trip and processor.decode(row.ids) == row.text
        for row in decoded
        if row.ids
    )
    first_sample_counts = Counter(
        (row.doc_id, row.text) for row in decoded if row.sample == 0
    )
    assert first_sample_counts == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    assert [tuple(row)[1:] for row in decoded if row.doc_id == 900] == [
        (0, [], 0, 0, 0, True, "")
    ]


def test_literal_whitespace_marker_is_reported_as_round_trip_failure(model):
    assert set(
        tuples(
            sample_segmentations(create_corpus_df([(1, "a▁b")]), model), "round_trip"
        )
    ) == {(False,)}


def test_decodes_edge_case_ids(model):
    id_lists = [None, [], [1, None, 2], [3 + 0xFF]]
    decoded_df = decode_pieces(
        create_df(enumerate(id_lists), "n int, ids array<int>"), model
    )
    assert tuples(decoded_df, "n", "text") == with_doc_ids([None, "", "", "\ufffd"])


def test_handles_empty_tables_and_batches_without_text(model):
    assert sample_segmentations(create_corpus_df([]), model).collect() == []
    assert tuples(
        sample_segmentations(create_corpus_df([(1, None)]), model), "ids"
    ) == [([],)]


def test_query_returns_distinct_lossless_samples_for_each_document(
    spark, typical_archive, typical_rows
):
    rows = sampled_segmentations(spark, typical_archive).collect()
    assert {row.doc_id for row in rows} == {
        doc["doc_id"] for doc in typical_rows("documents")
    }
    assert all(row.round_trip for row in rows) and len(
        {(row.doc_id, tuple(row.ids)) for row in rows}
    ) == len(rows)
