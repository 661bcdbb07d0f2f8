"""Classify reviews as complaints based on their text."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, lower, regexp_extract_all

from assaylake.marts.products import is_low, is_valid_score
from assaylake.sources import files
from assaylake.sources.feeds import REVIEWS
from assaylake.tables import Tables

# A token is a word or a single emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_NUM_HASH_FEATURES = 2**16


def commented_reviews(tables: Tables) -> DataFrame:
    """Return reviews with a creation date, a message and a valid score. `is_low` flags scores of 1 or 2."""
    columns = (
        "review_id",
        "review_creation_date",
        "review_comment_title",
        "review_comment_message",
    )
    return (
        tables.silver(REVIEWS)
        .filter(is_valid_score("review_score"))
        .dropna(subset=["review_creation_date", "review_comment_message"])
        .select(*columns, is_low("review_score").alias("is_low"))
    )


@dataclass(frozen=True)
class ComplaintModel:
    """Logistic regression on a binary bag of words from the full title and message, hashed to avoid a vocabulary."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, reviews: DataFrame, path: str) -> ComplaintModel:
        """Fit on rows of `commented_reviews` and save the model as a new version under `path`."""
        train_df = _with_text_features(reviews).select(
            "features", col("is_low").cast("double").alias("label")
        )
        estimator = LogisticRegression(
            family="binomial",
            regParam=0.003,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        model_id = uuid.uuid4().hex
        estimator.fit(train_df).write().session(reviews.sparkSession).save(
            f"{path}/{model_id}"
        )
        files.save_version(reviews.sparkSession, f"{path}/latest", model_id)
        # Reload the model: a freshly fitted one references the session, which cannot always be serialized to executors.
        return cls.load(reviews.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ComplaintModel:
        model_id = files.read_latest_version(spark, f"{path}/latest")
        if model_id is None:
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(
            LogisticRegressionModel.read().session(spark).load(f"{path}/{model_id}")
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add `low_risk`, between 0 and 1."""
        scored = self.regression.transform(_with_text_features(reviews))
        return scored.select(
            *reviews.columns, vector_to_array(col("probability"))[1].alias("low_risk")
        )


def _with_text_features(reviews: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "review_comment_title", "review_comment_message"))
    tokenized = reviews.withColumn(
        "words", regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    )
    return HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    ).transform(tokenized)
