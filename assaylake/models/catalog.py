"""Registry of prediction tasks and their training data, with helpers to fit and score them in a lakehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from assaylake.lakehouse import Lakehouse
from assaylake.models.categories import CategoryModel, measured_products
from assaylake.models.complaints import ComplaintModel, commented_reviews
from assaylake.models.delivery import (
    DeliveryTimeModel,
    LateDeliveryModel,
    purchase_features,
)
from assaylake.session import materialize
from assaylake.tables import Tables

Model = DeliveryTimeModel | LateDeliveryModel | ComplaintModel | CategoryModel


@dataclass(frozen=True)
class Prediction:
    """A prediction task: the model trains on `rows` with a non-null `outcome` label and adds `score` to any row."""

    name: str
    model: type[Model]
    rows: Callable[[Tables], DataFrame]
    key: str
    outcome: str
    score: str
    score_type: str = "double"

    def fit(self, lake: Lakehouse, features_df: DataFrame) -> Model | None:
        """Fit a model and save it to the lakehouse. Return None if there are no labeled rows."""
        training_df = features_df.filter(isnotnull(self.outcome))
        return (
            None
            if training_df.isEmpty()
            else self.model.fit(training_df, lake.model_folder(self.name))
        )

    def load(self, lake: Lakehouse) -> Model:
        return self.model.load(lake.spark, lake.model_folder(self.name))


DELIVERY_DAYS = Prediction(
    "delivery_days",
    DeliveryTimeModel,
    purchase_features,
    "order_id",
    outcome="actual_days",
    score="predicted_days",
)
LATE_DELIVERY = Prediction(
    "late_delivery",
    LateDeliveryModel,
    purchase_features,
    "order_id",
    outcome="is_late",
    score="late_risk",
)
LOW_REVIEW = Prediction(
    "low_review",
    ComplaintModel,
    commented_reviews,
    "review_id",
    outcome="is_low",
    score="low_risk",
)
PRODUCT_CATEGORY = Prediction(
    "product_category",
    CategoryModel,
    measured_products,
    "product_id",
    outcome="product_category_name",
    score="predicted_category",
    score_type="string",
)

PREDICTIONS = {
    prediction.name: prediction
    for prediction in (DELIVERY_DAYS, LATE_DELIVERY, LOW_REVIEW, PRODUCT_CATEGORY)
}


def refresh_scores(
    lake: Lakehouse, prediction: Prediction, refit: bool = False
) -> DataFrame:
    """Score all rows with the saved model, retraining first if `refit` is set. Scores go to the dq layer, not silver."""
    features_df = prediction.rows(lake)
    if refit:
        features_df = materialize(features_df)
        prediction.fit(lake, features_df)
    scored_df = (
        prediction.load(lake)
        .score(features_df)
        .select(prediction.key, prediction.outcome, prediction.score)
    )
    return lake.table("dq", f"{prediction.name}_scores").swap(scored_df)
