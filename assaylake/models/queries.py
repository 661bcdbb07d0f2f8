"""Train each model on one split of an archive and return its holdout predictions, with actual outcomes where known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, substring, to_date

from assaylake.functions.columns import typed_null
from assaylake.lakehouse import Lakehouse
from assaylake.models.catalog import (
    DELIVERY_DAYS,
    LATE_DELIVERY,
    LOW_REVIEW,
    PRODUCT_CATEGORY,
    Prediction,
)
from assaylake.session import materialize
from assaylake.tables import Archive

TRAIN_BEFORE = dt.date(2024, 7, 1)

# Products whose id ends in one of these are held out of training to measure prediction accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def predict_delivery_days(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict days to delivery, as of purchase, for each order placed after the training period."""
    is_train = to_date("bought") < train_before
    return _score_holdout(
        Archive(spark, data_dir), Lakehouse.scratch(spark), DELIVERY_DAYS, is_train
    )


def predict_late_delivery(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the risk, as of purchase, that each order placed after the training period misses its estimated date."""
    is_train = to_date("bought") < train_before
    return _score_holdout(
        Archive(spark, data_dir), Lakehouse.scratch(spark), LATE_DELIVERY, is_train
    )


def predict_low_review(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of a low score from the text of each review written after the training period."""
    is_train = to_date("review_creation_date") < train_before
    return _score_holdout(
        Archive(spark, data_dir), Lakehouse.scratch(spark), LOW_REVIEW, is_train
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled and held-out products, and store them separately from the dimension table."""
    lake = Lakehouse.scratch(spark)
    is_train = isnotnull("product_category_name") & ~substring(
        "product_id", -1, 1
    ).isin(*HOLDOUT_ID_SUFFIXES)
    scored = _score_holdout(Archive(spark, data_dir), lake, PRODUCT_CATEGORY, is_train)
    proposals = scored.withColumnRenamed("product_category_name", "actual_category")
    return lake.table("dq", "category_proposals").swap(proposals)


def _score_holdout(
    archive: Archive, lake: Lakehouse, prediction: Prediction, is_train: Column
) -> DataFrame:
    """Fit on rows matching `is_train` and score the holdout set. Scores are null if there is no usable training data."""
    df = materialize(prediction.rows(archive))
    model = prediction.fit(lake, df.filter(is_train))
    holdout_df = df.filter(~is_train)
    scored = (
        model.score(holdout_df)
        if model
        else holdout_df.withColumn(prediction.score, typed_null(prediction.score_type))
    )
    return scored.select(prediction.key, prediction.outcome, prediction.score)
