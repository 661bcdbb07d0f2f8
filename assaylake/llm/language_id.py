"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word found in any language profile is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest n-grams found in any profile. A text is assigned the language with the best mean word score.

Spark computes the profiles over all training texts. They retain features that make up at least `min_share` of a
language's words, or of its n-grams of one length, so their size is bounded by the number of languages, not the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    substring,
    when,
)

from assaylake.llm.documents import inclusive_range, with_struct_fields
from assaylake.llm.tasks import ship_library, slice_by_bytes, split_words
from assaylake.operators.frames import lookup_join
from assaylake.session import stage

UNDETERMINED = "und"

# Up to 64 letters and combining marks. Longer runs, as in scripts without spaces, are split into multiple words.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,63}"
_WHOLE_WORD_ORDER = 0
_MAX_BATCH_BYTES = 2**22


def learn_profiles(
    labelled_df: DataFrame, max_gram: int = 5, min_share: float = 2e-6
) -> DataFrame:
    """Learn language profiles from `text` and `lang`: a `gain` per language, `order` (0 for words) and `feature`.

    The gain is the log ratio of a feature's frequency to `min_share`, the frequency assumed for missing features.
    The result has at most `(max_gram + 1) / min_share` rows per language and can be stored as a regular table. Rows
    with a null text or language are ignored, and duplicate rows are each counted.
    """
    tokens_df = labelled_df.filter(isnotnull("lang")).select(
        "lang", explode(_words("text")).alias("feature")
    )
    word_counts_df = stage(
        tokens_df.groupBy(
            "lang", lit(_WHOLE_WORD_ORDER).alias("order"), "feature"
        ).count()
    )

    word_orders_df = word_counts_df.withColumn(
        "order", explode(sequence(lit(1), lit(max_gram)))
    )
    padded_word = when(col("order") == 1, col("feature")).otherwise(
        concat(lit(" "), "feature", lit(" "))
    )
    starts = explode(inclusive_range(1, length("feature") - col("order") + 1)).alias(
        "start"
    )
    positions_df = word_orders_df.withColumn("feature", padded_word).select("*", starts)
    ngram = substring("feature", col("start"), col("order")).alias("feature")
    ngram_counts_df = stage(
        positions_df.groupBy("lang", "order", ngram).agg(F.sum("count").alias("count"))
    )

    counts_df = word_counts_df.unionByName(ngram_counts_df)
    totals_df = stage(
        counts_df.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    gain = log(col("count") / col("total") / min_share).alias("gain")
    return (
        lookup_join(counts_df, totals_df, "lang", "order")
        .select("lang", "order", "feature", gain)
        .filter("gain > 0")
    )


def identify_language(
    docs_df: DataFrame, profiles_df: DataFrame, max_profile_rows: int = 20_000_000
) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1) to each document. Rows are scored independently, without a shuffle.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the profiles are empty. Ties
    resolve to the language that sorts first; a script absent from every profile is such a tie and scores at most 0.5.
    The profiles are broadcast, so exceeding `max_profile_rows` raises ValueError; retrain with a larger `min_share`.
    """
    profiles_df = stage(profiles_df)
    if profiles_df.count() > max_profile_rows:
        raise ValueError(
            f"the profiles have over {max_profile_rows} rows; learn them with a larger min_share"
        )
    ship_library(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        _LanguageModel.of(profiles_df.toArrow())
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts, _MAX_BATCH_BYTES)
            ]
        )

    return with_struct_fields(
        docs_df, predict.asNondeterministic()(array_join(_words("text"), " "))
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class _LanguageModel:
    """Lookup tables, one per n-gram order, that map each feature to its languages and their gains."""

    languages: list[str]
    orders: dict[int, pa.RecordBatch]

    @classmethod
    def of(cls, profiles: pa.Table) -> _LanguageModel:
        languages = sorted(profiles["lang"].unique().to_pylist())
        indexed_profiles = profiles.append_column(
            "number", pc.index_in(profiles["lang"], pa.array(languages, pa.string()))
        )
        orders = {}
        for order in profiles["order"].unique().to_pylist():
            features = indexed_profiles.filter(pc.field("order") == order).group_by(
                "feature"
            )
            (orders[order],) = (
                features.aggregate([("number", "list"), ("gain", "list")])
                .combine_chunks()
                .to_batches()
            )
        return cls(languages, orders)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, scored by a softmax over the languages and an undetermined class with gain 0.

        Words are strongly correlated, so the logits are scaled to grow with the square root of the word count.
        """
        words, word_indices, text_indices = split_words(texts)
        n_words = np.bincount(text_indices, minlength=len(texts))
        gain_sums = [
            np.bincount(text_indices, gains[word_indices], len(texts))
            for gains in self._word_gains(words).T
        ]
        logits = np.stack([*gain_sums, np.zeros(len(texts))]) / np.sqrt(
            np.maximum(n_words, 1)
        )
        is_scorable = (n_words > 0) & bool(self.languages)
        best_indices = np.where(is_scorable, logits.argmax(axis=0), len(self.languages))
        score = is_scorable / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language, backing off from whole words to shorter n-grams until one matches."""
        gains = np.zeros((len(words), len(self.languages)))
        unmatched = np.arange(len(words))
        for order in sorted(
            self.orders, key=lambda order: (order != _WHOLE_WORD_ORDER, -order)
        ):
            if not len(unmatched):
                break
            features, word_indices = _extract_features(words.take(unmatched), order)
            row_indices = (
                pc.index_in(features, self.orders[order]["feature"])
                .fill_null(-1)
                .to_numpy()
            )
            matches = (
                self.orders[order]
                .drop_columns("feature")
                .take(row_indices[row_indices >= 0])
            )
            word_indices = word_indices[row_indices >= 0]
            flat_indices = word_indices[
                pc.list_parent_indices(matches["number_list"]).to_numpy()
            ] * len(self.languages)
            flat_indices += matches["number_list"].flatten().to_numpy()
            gain_sums = np.bincount(
                flat_indices,
                matches["gain_list"].flatten().to_numpy(),
                len(unmatched) * len(self.languages),
            )
            match_counts = np.bincount(word_indices, minlength=len(unmatched))
            gains[unmatched] = (
                gain_sums.reshape(len(unmatched), -1)
                / np.maximum(match_counts, 1)[:, None]
            )
            unmatched = unmatched[match_counts == 0]
        return gains


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features of the given order and the index of each feature's source word."""
    if order == _WHOLE_WORD_ORDER:
        return words, np.arange(len(words))
    padded_words = [word if order == 1 else f" {word} " for word in words.to_pylist()]
    ngrams = [
        word[start : start + order]
        for word in padded_words
        for start in range(len(word) - order + 1)
    ]
    counts = [max(len(word) - order + 1, 0) for word in padded_words]
    return pa.array(ngrams, pa.string()), np.repeat(np.arange(len(words)), counts)
