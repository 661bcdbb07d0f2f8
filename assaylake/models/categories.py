"""Predict a product's category from its measurements."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    ln,
    struct,
    transform,
    var_pop,
)

from assaylake.functions.columns import typed_null, safe_divide
from assaylake.session import materialize
from assaylake.sources.feeds import PRODUCTS
from assaylake.sources.table import Table
from assaylake.tables import Tables

MEASURE_COLUMNS = PRODUCTS.columns[2:]

# Maximum number of categories scored in one pass. Additional categories require more passes.
CATEGORIES_PER_PASS = 2_000

# Variance smoothing: keeps a feature's variance positive when there are too few products to estimate it.
_PRIOR_VARIANCE = 0.1

# Cap each feature's squared z-score so that a single outlier cannot dominate the prediction.
_MAX_SQUARED_Z_SCORE = 25


def measured_products(tables: Tables) -> DataFrame:
    return tables.silver(
        PRODUCTS, "product_id", "product_category_name", *MEASURE_COLUMNS
    )


@dataclass(frozen=True)
class CategoryModel:
    """Gaussian Naive Bayes on log-transformed measurements, with per-category means and pooled variances.

    `profiles` has one row per category. A null, zero or negative measurement penalises all categories equally.
    """

    profiles: DataFrame

    @classmethod
    def fit(cls, products: DataFrame, path: str) -> CategoryModel:
        """Fit on labelled products in a single aggregation and save the model to `path`."""
        log_features = [ln(name) for name in MEASURE_COLUMNS]
        profiles = products.groupBy(col("product_category_name").alias("category")).agg(
            F.count("*").alias("products"),
            array(*map(F.count, log_features)).alias("known"),
            array(*map(avg, log_features)).alias("means"),
            array(*map(var_pop, log_features)).alias("variances"),
        )
        return cls(Table(products.sparkSession, path).swap(profiles))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        return cls(Table(spark, path).read())

    def score(
        self, products: DataFrame, per_pass: int = CATEGORIES_PER_PASS
    ) -> DataFrame:
        """Add `predicted_category`. Profiles are inlined as literals to avoid shuffling the products."""
        pooled_stats = self._pooled_statistics()

        def score_category(profile: Column) -> Column:
            return struct(
                _log_likelihood(profile, pooled_stats).alias("fit"),
                profile["category"].alias("category"),
            )

        scored = products.withColumns(
            {
                "logs": array(*map(ln, MEASURE_COLUMNS)),
                "best": typed_null("struct<fit double, category string>"),
            }
        )
        for pass_index, profiles in enumerate(
            itertools.batched(self.profiles.toLocalIterator(), per_pass)
        ):
            scored = materialize(scored) if pass_index else scored
            best_in_pass = array_max(
                transform(_profiles_to_array(profiles), score_category)
            )
            scored = scored.withColumn("best", greatest("best", best_in_pass))
        return scored.select(
            *products.columns, col("best.category").alias("predicted_category")
        )

    def _pooled_statistics(self) -> Row:
        """Return each feature's overall `mean` and pooled within-category `variance`."""

        def pool_feature(index: int) -> Column:
            count, mean, variance = (
                get(name, index) for name in ("known", "means", "variances")
            )
            degrees_of_freedom = F.sum(greatest(count - 1, lit(0))) + 1
            return struct(
                safe_divide(F.sum(count * mean), F.sum(count)).alias("mean"),
                (
                    (F.sum(count * variance) + _PRIOR_VARIANCE) / degrees_of_freedom
                ).alias("variance"),
            )

        return self.profiles.agg(
            *(
                pool_feature(index).alias(name)
                for index, name in enumerate(MEASURE_COLUMNS)
            )
        ).first()


def _log_likelihood(profile: Column, pooled_stats: Row) -> Column:
    """Return the joint log-likelihood of a category and a product's `logs`, up to a constant."""

    def squared_z_score(index: int, stats: Row) -> Column:
        expected = coalesce(get(profile["means"], index), lit(stats.mean))
        return least(
            F.pow(get("logs", index) - expected, 2) / lit(stats.variance),
            lit(_MAX_SQUARED_Z_SCORE),
        )

    return (
        ln(profile["products"])
        - sum(squared_z_score(index, stats) for index, stats in enumerate(pooled_stats))
        / 2
    )


def _profiles_to_array(profiles: Sequence[Row]) -> Column:
    profiles_json = json.dumps(
        [
            {name: row[name] for name in ("category", "products", "means")}
            for row in profiles
        ]
    )
    return from_json(
        lit(profiles_json),
        "array<struct<category string, products bigint, means array<double>>>",
    )
