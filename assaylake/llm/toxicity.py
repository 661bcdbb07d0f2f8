"""A toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation provides positive labels only, and some unlabelled documents are toxic too. Given the class prior, the
negative-class risk is the loss on unlabelled documents minus the prior-weighted loss on toxic ones. A flexible model
can drive this estimate below zero by overfitting, so training switches to gradient ascent on it whenever that happens.

Sampling, term selection and feature extraction run in Spark. Only the samples' sparse features are collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    split,
    xxhash64,
)

from assaylake.functions.columns import total
from assaylake.llm.documents import normalized_words
from assaylake.llm.tasks import (
    lengths_to_offsets,
    ship_library,
    slice_by_bytes,
    split_words,
)
from assaylake.operators.frames import lookup_join
from assaylake.session import stage

# A term is either a whole word, marked by a trailing space, or a prefix of one of these lengths, to match inflections.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Longer texts are scored as if they had this many words at the same term density. If counts were normalized by the
# square root of the full length, incidental matches in a clean text could raise its score arbitrarily.
LONG_TEXT_WORDS = 1_000

_MIN_LIFT = 2.0
_MIN_EVIDENCE = 3.0
_LEARNING_RATE = 0.3
_MAX_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over term counts normalized by the square root of the text length.

    Texts are not truncated. Beyond `LONG_TEXT_WORDS`, the score depends only on term density across the whole text.
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def fit_toxicity(
    corpus: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    max_terms: int = 1_000,
    l2: float = 1e-6,
    steps: int = 600,
) -> ToxicityModel:
    """Fit a model using documents whose `doc_id` is in `confirmed` as positives and all of `corpus` as unlabelled.

    `prior` is the fraction of toxic documents in the corpus. Training samples at most `max_confirmed` and
    `max_unlabelled` distinct texts by smallest hash, so it is independent of row order and partitioning, and duplicates
    count once. Null texts are treated as empty, and null ids never match. With no confirmed documents, or with a
    prior of 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be from 0 to 1")
    digests_df = stage(corpus.select("doc_id", xxhash64("text").alias("digest")))

    def sample_by_hash(df: DataFrame, limit: int, label_col: str) -> DataFrame:
        return (
            df.select("digest")
            .distinct()
            .orderBy("digest")
            .limit(limit)
            .withColumn(label_col, lit(True))
        )

    toxic_df = sample_by_hash(
        lookup_join(digests_df, confirmed.select("doc_id"), "doc_id", how="left_semi"),
        max_confirmed,
        "toxic",
    )
    labels_df = stage(
        toxic_df.join(
            sample_by_hash(digests_df, max_unlabelled, "unlabelled"), "digest", "full"
        ).fillna(False)
    )
    if prior in (0, 1) or labels_df.filter("toxic").isEmpty():
        return ToxicityModel((), (), _logit(prior))

    texts_df = corpus.select(xxhash64("text").alias("digest"), "text").join(
        broadcast(labels_df), "digest"
    )
    sample_df = stage(
        texts_df.dropDuplicates(["digest"]).withColumn("text", _normalize_text("text"))
    )
    terms = _select_discriminative_terms(sample_df, max_terms)

    @arrow_udf("array<struct<term: int, value: double>>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return _extract_features(texts, terms)

    ship_library(corpus.sparkSession)
    training_data = (
        sample_df.withColumn("features", features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("digest")
    )
    label_masks = (
        training_data["toxic"].to_numpy(),
        training_data["unlabelled"].to_numpy(),
    )
    parameters = _minimise_risk(
        _SparseMatrix.of(training_data["features"].combine_chunks(), len(terms)),
        *label_masks,
        prior,
        l2,
        steps,
    )
    return ToxicityModel(terms, tuple(parameters[:-1].tolist()), float(parameters[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a `score` from 0 to 1 and a `predicted` label, which is 1 if the score is at least `threshold`, else 0.

    Rows are scored independently, with no shuffle. Null or empty texts score the same as texts with no known terms.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        features = _SparseMatrix.of(
            _extract_features(texts, model.terms), len(model.terms)
        )
        return pa.array(_sigmoid(features.times(np.array(model.weights)) + model.bias))

    ship_library(docs.sparkSession)
    scored_df = docs.withColumn("score", score_udf(_normalize_text("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _normalize_text(text_col: str) -> Column:
    return array_join(normalized_words(text_col), " ")


def _select_discriminative_terms(
    sample_df: DataFrame, max_terms: int
) -> tuple[str, ...]:
    """Return the top terms that toxic texts use at over twice the baseline rate, ranked by Poisson likelihood ratio."""
    words_df = sample_df.select(
        "toxic", "unlabelled", explode(array_distinct(split("text", " "))).alias("word")
    )
    label_cols = ("toxic", "unlabelled")
    words_df = stage(
        words_df.filter("word != ''")
        .groupBy("word")
        .agg(*(count_if(label).alias(label) for label in label_cols))
    )
    sum_exprs = [total(label).alias(label) for label in label_cols]
    toxic_total, unlabelled_total = words_df.agg(*sum_exprs).first()

    whole_word = concat("word", lit(" "))
    terms = array_distinct(
        array(whole_word, *(left(whole_word, lit(length)) for length in STEM_LENGTHS))
    )
    term_counts_df = (
        words_df.select(*label_cols, explode(terms).alias("term"))
        .groupBy("term")
        .agg(*sum_exprs)
    )
    observed = col("toxic")
    expected = (
        _MIN_LIFT * (col("unlabelled") + 1) * (toxic_total + 1) / (unlabelled_total + 1)
    )
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    ranked_df = term_counts_df.filter(
        (observed > expected) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    ).orderBy(log_likelihood_ratio.desc(), "term")
    return tuple(row.term for row in ranked_df.limit(max_terms).collect())


def _extract_features(texts: pa.Array, terms: tuple[str, ...]) -> pa.ListArray:
    """Return each text's sparse (`term`, `value`) entries, one per term and distinct word. Repeated terms are additive."""
    vocabulary = pa.array(terms, pa.string())

    def featurize_batch(batch: pa.Array) -> pa.ListArray:
        words, token_word_ids, token_text_ids = split_words(batch)
        whole_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
        forms = [
            whole_words,
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
        term_ids = np.stack(
            [pc.index_in(form, vocabulary).fill_null(-1).to_numpy() for form in forms],
            axis=1,
        )
        term_ids[:, 1:][term_ids[:, 1:] == term_ids[:, :1]] = -1

        in_vocabulary = (term_ids >= 0).any(axis=1)[token_word_ids]
        pair_keys, counts = np.unique(
            token_text_ids[in_vocabulary] * len(words) + token_word_ids[in_vocabulary],
            return_counts=True,
        )
        text_ids, word_ids = np.divmod(pair_keys, len(words))
        n_words = np.bincount(token_text_ids)[text_ids]
        values = counts / n_words * np.sqrt(np.minimum(n_words, LONG_TEXT_WORDS))
        pair_idx, form_idx = np.nonzero(term_ids[word_ids] >= 0)
        entries = pa.StructArray.from_arrays(
            [term_ids[word_ids[pair_idx], form_idx], values[pair_idx]],
            ["term", "value"],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_ids[pair_idx], minlength=len(batch))),
            entries,
        )

    return pa.concat_arrays(
        [
            featurize_batch(texts[batch_slice])
            for batch_slice in slice_by_bytes(texts, _MAX_BATCH_BYTES)
        ]
    )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, features: pa.ListArray, n_terms: int) -> _SparseMatrix:
        columns, values = (field.to_numpy() for field in features.flatten().flatten())
        return cls(
            pc.list_parent_indices(features).to_numpy(),
            columns,
            values,
            (len(features), n_terms),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * gradients[self.rows], self.shape[1]
        )


def _minimise_risk(
    features: _SparseMatrix,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    l2: float,
    steps: int,
) -> np.ndarray:
    """Minimise the nnPU logistic risk with Adam. Return the weights, clipped to be non-negative, followed by the bias."""
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    parameters = np.append(np.zeros(features.shape[1]), _logit(prior))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        logits = features.times(parameters[:-1]) + parameters[-1]
        probs = _sigmoid(logits)
        negative_risk = negative_weights @ np.logaddexp(0, logits)
        logit_grads = (
            positive_weights * (probs - 1) + negative_weights * probs
            if negative_risk >= 0
            else -negative_weights * probs
        )
        gradient = np.append(
            features.transposed_times(logit_grads) + l2 * parameters[:-1],
            logit_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))
