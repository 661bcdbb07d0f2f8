from __future__ import annotations

import math

import pytest

from assaylake.llm.language_id import identify_language, learn_profiles
from assaylake.llm.queries import predicted_languages
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    with_doc_ids,
    make_edge_case_rows,
)
from tests.support.frames import tuples

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages; "momo" is a loanword in the first.
TRAINING_ROWS = [
    ("ka", "kala kila kula momo"),
    ("mo", "moma momi mumo omomo"),
    (None, "zzz"),
    ("mo", None),
]


def predict_languages(texts: list[str | None]) -> list[tuple]:
    predictions_df = identify_language(
        create_corpus_df(with_doc_ids(texts)),
        learn_profiles(create_corpus_df(TRAINING_ROWS, LABELLED_SCHEMA)),
    )
    return [
        prediction
        for _, *prediction in tuples(predictions_df, "doc_id", "lang_pred", "score")
    ]


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams():
    languages = [
        language
        for language, _ in predict_languages(["MOMO!", "mumomi", "kalakula", "xkx"])
    ]
    assert languages == ["ka", "mo", "ka", "ka"]


def test_scores_are_computed_from_log_frequencies():
    log_ratio = math.log(0.25 / 2e-6)
    assert predict_languages(["kala", "kala moma", "語"]) == [
        ["ka", pytest.approx(1 / (1 + 2 * math.exp(-log_ratio)))],
        ["ka", pytest.approx(1 / (2 + math.exp(-log_ratio / math.sqrt(2))))],
        ["ka", pytest.approx(1 / 3)],
    ]


def test_texts_without_letters_are_undetermined():
    assert predict_languages([None, "", " 12 + 3 🙂"]) == [["und", 0]] * 3


def test_every_edge_case_row_gets_a_prediction():
    rows = identify_language(
        create_corpus_df(make_edge_case_rows()),
        learn_profiles(create_corpus_df(TRAINING_ROWS, LABELLED_SCHEMA)),
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_extra_columns_preserved(rows, "score")


def test_handles_empty_tables():
    empty_profiles = learn_profiles(create_corpus_df([], LABELLED_SCHEMA))
    assert tuples(
        identify_language(create_corpus_df([(1, "kala")]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert predict_languages([]) == []


def test_profiles_are_pruned_by_min_share_and_size_checked_before_broadcast():
    profiles = learn_profiles(
        create_corpus_df([("ka", "a a a b")], LABELLED_SCHEMA),
        max_gram=1,
        min_share=0.3,
    )
    assert tuples(profiles, "order", "feature") == [(0, "a"), (1, "a")]
    with pytest.raises(ValueError, match="min_share"):
        identify_language(create_corpus_df([]), profiles, max_profile_rows=1)


def test_query_is_accurate_on_held_out_documents(spark, typical_archive, typical_rows):
    labels = {doc["doc_id"]: doc["lang"] for doc in typical_rows("documents")}
    held_out = predicted_languages(spark, typical_archive).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
