from __future__ import annotations

import random

import pytest

from assaylake.llm.queries import toxicity_scores
from assaylake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import create_df, tuples, values

# Synthetic toxic terms.
INSULTS = ["zork", "zorkish", "wux", "qyvvy"]


def generate_documents(doc_ids: range) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every fifth document is toxic."""
    vocabulary = generate_text(0, 300).split()

    def make_text(rng: random.Random, is_toxic: bool) -> str:
        return " ".join(
            rng.choices(vocabulary, k=rng.randint(20, 80))
            + rng.choices(INSULTS, k=3 * is_toxic)
        )

    return [
        (doc_id, make_text(random.Random(doc_id), doc_id % 5 == 0))
        for doc_id in doc_ids
    ]


def ids(doc_ids):
    return create_df(zip(doc_ids), "doc_id long")


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    """Fit a model with only a quarter of the toxic documents labelled as positive."""
    return fit_toxicity(
        create_corpus_df(generate_documents(range(800)) + make_edge_case_rows()),
        ids([*range(0, 800, 20), 0, None, 5000]),
        prior=0.2,
    )


def test_unlabelled_toxic_documents_are_not_learned_as_negatives(model):
    predictions = tuples(
        score_toxicity(create_corpus_df(generate_documents(range(1200))), model),
        "doc_id",
        "predicted",
    )
    assert (
        sum(predicted != (doc_id % 5 == 0) for doc_id, predicted in predictions) <= 12
    )


@pytest.mark.parametrize("n_words", [1_000, 20_000, 100_000])
def test_prediction_is_independent_of_text_length(model, n_words):
    def make_text(insults_per_thousand: int) -> str:
        words = random.Random(1).choices(
            generate_text(0, 300).split(), k=1_000 - insults_per_thousand
        )
        return " ".join(
            (words + INSULTS[:1] * insults_per_thousand) * (n_words // 1_000)
        )

    scored_df = score_toxicity(
        create_corpus_df([(0, make_text(1)), (1, make_text(50))]), model
    )
    assert tuples(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_edge_case_rows_score_low(model):
    rows = score_toxicity(create_corpus_df(make_edge_case_rows()), model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.7 and row.predicted == 0 for row in rows
    )
    assert_extra_columns_preserved(rows, "score")
    assert score_toxicity(create_corpus_df([]), model).collect() == []
    assert values(
        score_toxicity(create_corpus_df([(1, None)]), model), "predicted"
    ) == [0]


def test_capped_training_sample_is_independent_of_order_and_duplicates():
    rows = generate_documents(range(400))
    positives_df = ids(range(0, 400, 5))
    baseline_model, reordered_model = (
        fit_toxicity(
            create_corpus_df(training_rows),
            positives_df,
            0.2,
            max_confirmed=30,
            max_unlabelled=200,
            steps=20,
        )
        for training_rows in (rows, rows[::-1] + rows[:100])
    )
    assert baseline_model == reordered_model and baseline_model.terms


@pytest.mark.parametrize("rows", [[], generate_documents(range(5))])
def test_score_falls_back_to_prior_without_positive_labels(rows):
    untrained_model = fit_toxicity(create_corpus_df(rows), ids([]), prior=0.1)
    assert values(
        score_toxicity(create_corpus_df([(1, "zork"), (2, None)]), untrained_model),
        "score",
    ) == pytest.approx([0.1, 0.1])


def test_query_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_dir
):
    dataset_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, dataset_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
