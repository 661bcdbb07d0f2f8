"""Predict an order's delivery time and late-delivery risk from features available at purchase."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
)

from assaylake.functions.columns import ColumnOrName
from assaylake.functions.geo import STATE_CODES, is_in_country_bounds
from assaylake.functions.times import hours_between
from assaylake.marts.delivery import days_late, with_coordinates, shipping_km
from assaylake.models.linear import LinearFormula
from assaylake.operators.frames import lookup_join
from assaylake.session import materialize
from assaylake.sources.feeds import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, SELLERS
from assaylake.tables import Tables


@dataclass(frozen=True)
class ClipLimits:
    """Upper bounds for clipping. No rows are dropped. Use the same limits for training and scoring.

    Feature values above their limit are treated as data errors. Lost parcels are outliers that purchase-time features
    cannot explain, so training labels are capped at `fitted_days`. Predictions are capped at `predicted_days`.
    """

    promised_days: int = 60
    farthest_km: int = 5000
    handover_hours: int = 720
    item_count: int = 20
    fitted_days: int = 45
    predicted_days: int = 365


def purchase_features(tables: Tables) -> DataFrame:
    """Return one row per order with purchase-time features and, where known, the labels `actual_days` and `is_late`.

    Coordinates are averaged over in-country samples only, because the silver averages are distorted by outliers.
    """
    coordinates = ("geolocation_lat", "geolocation_lng")
    samples = tables.raw(GEOLOCATION).filter(is_in_country_bounds(*coordinates))
    centroids = samples.groupBy("geolocation_zip_code_prefix").agg(
        *(avg(name).alias(name) for name in coordinates)
    )
    orders = tables.silver(ORDERS).select(
        "order_id",
        "customer_id",
        col("order_purchase_timestamp").alias("bought"),
        datediff("order_estimated_delivery_date", "order_purchase_timestamp").alias(
            "promised_days"
        ),
        col("days_to_delivery").alias("actual_days"),
        (days_late() > 0).alias("is_late"),
    )
    orders = lookup_join(
        orders, with_coordinates(tables, CUSTOMERS, centroids), "customer_id"
    )
    items = tables.silver(ITEMS, "order_id", "seller_id", "shipping_limit_date")
    items = lookup_join(
        items, with_coordinates(tables, SELLERS, centroids), "seller_id"
    )
    basket_features = (
        lookup_join(items, orders, "order_id", how="inner")
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            F.max(shipping_km()).alias("farthest_km"),
            hours_between(F.max("bought"), F.max("shipping_limit_date")).alias(
                "handover_hours"
            ),
        )
    )
    return orders.join(basket_features, "order_id", "left").drop(
        "customer_id", "customer_lat", "customer_lng"
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Ridge regression on log-transformed delivery days, which predicts a typical time rather than the mean."""

    log_days: LinearFormula
    limits: ClipLimits

    @classmethod
    def fit(
        cls, orders: DataFrame, path: str, limits: ClipLimits = ClipLimits()
    ) -> DeliveryTimeModel:
        """Fit on rows of `purchase_features` with a non-null `actual_days` and save the model to `path`."""
        label = log1p(_clip("actual_days", limits.fitted_days))
        estimator = GeneralizedLinearRegression(family="gaussian", regParam=0.005)
        log_days = LinearFormula.fit(
            estimator, orders, _delivery_time_features(limits), label
        )
        log_days.save(orders.sparkSession, path)
        return cls(log_days, limits)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, limits: ClipLimits = ClipLimits()
    ) -> DeliveryTimeModel:
        return cls(LinearFormula.load(spark, path), limits)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_days`."""
        days = expm1(self.log_days.apply(_delivery_time_features(self.limits)))
        return orders.withColumn(
            "predicted_days", _clip(days, self.limits.predicted_days)
        )


@dataclass(frozen=True)
class LateDeliveryModel:
    """Logistic regression of late-delivery risk on the log ratio of predicted to promised days.

    Late orders are rare, but every delivery provides a transit time. The delivery time model trains on all of them,
    so the minority class only has to support a one-dimensional calibration.
    """

    time: DeliveryTimeModel
    log_odds: LinearFormula

    @classmethod
    def fit(
        cls, orders: DataFrame, path: str, limits: ClipLimits = ClipLimits()
    ) -> LateDeliveryModel:
        """Fit on rows of `purchase_features` with a non-null `is_late` and save the model to `path`."""
        time_model = DeliveryTimeModel.fit(orders, f"{path}/time", limits)
        # Pre-aggregate orders into log-ratio buckets so that each training iteration reads only a few hundred rows.
        bucket = F.round(_predicted_vs_promised(limits), 2).alias("level")
        bucket_counts = materialize(
            time_model.score(orders).groupBy(bucket, "is_late").count()
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=1e-4, tol=1e-2
        )
        log_odds = LinearFormula.fit(
            estimator, bucket_counts, {"tightness": col("level")}, col("is_late")
        )
        log_odds.save(orders.sparkSession, f"{path}/odds")
        return cls(time_model, log_odds)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, limits: ClipLimits = ClipLimits()
    ) -> LateDeliveryModel:
        return cls(
            DeliveryTimeModel.load(spark, f"{path}/time", limits),
            LinearFormula.load(spark, f"{path}/odds"),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `late_risk`, between 0 and 1."""
        risk = 1 / (
            1
            + exp(
                -self.log_odds.apply(
                    {"tightness": _predicted_vs_promised(self.time.limits)}
                )
            )
        )
        return self.time.score(orders).select(*orders.columns, risk.alias("late_risk"))


def _delivery_time_features(limits: ClipLimits) -> dict[str, Column]:
    """Build the features. Nulls are imputed as 0, with a missing-value indicator so the model can learn an offset."""
    state = col("customer_state")
    numeric_columns = ("promised_days", "farthest_km", "handover_hours", "item_count")
    return {
        **{name: _clip(name, getattr(limits, name)) for name in numeric_columns},
        **{f"lacks_{name}": isnull(name).cast("int") for name in numeric_columns},
        **{f"to_{code}": state.eqNullSafe(code).cast("int") for code in STATE_CODES},
    }


def _predicted_vs_promised(limits: ClipLimits) -> Column:
    """Return the log ratio of predicted to promised days. Null `promised_days` defaults to 1.5 times the prediction."""
    promised = _clip(
        coalesce("promised_days", 1.5 * col("predicted_days")), limits.promised_days
    )
    return log1p("predicted_days") - log1p(promised)


def _clip(value: ColumnOrName, limit: int) -> Column:
    """Clip the value to [0, `limit`], mapping null to 0."""
    return least(greatest(value, lit(0)), lit(limit))
