"""Linear models over named features: fitted with MLlib, saved as JSON weights and scored as a column expression."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from assaylake.sources import files


@dataclass(frozen=True)
class LinearFormula:
    """A linear predictor with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: GeneralizedLinearRegression,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
    ) -> LinearFormula:
        """Fit the estimator on `features`, which must be numeric and non-null."""
        feature_vector = array_to_vector(
            array(*features.values()).cast("array<double>")
        )
        model = estimator.fit(
            df.withColumns({"features": feature_vector, "label": label.cast("double")})
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearFormula:
        model_json = files.read_latest_version(spark, path)
        if model_json is None:
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(**json.loads(model_json))

    def save(self, spark: SparkSession, path: str) -> None:
        files.save_version(spark, path, json.dumps(asdict(self), indent=2))

    def apply(self, features: Mapping[str, Column]) -> Column:
        return sum(
            (
                features[name] * weight
                for name, weight in self.weights.items()
                if weight
            ),
            lit(self.intercept),
        )
