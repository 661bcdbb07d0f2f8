"""Tests for model accuracy on held-out data and for edge-case handling. Review texts are synthetic."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import lit

from assaylake.definitions import expand
from assaylake.models import queries
from assaylake.models.catalog import PREDICTIONS
from assaylake.models.categories import MEASURE_COLUMNS, CategoryModel
from assaylake.models.complaints import ComplaintModel
from assaylake.models.delivery import LateDeliveryModel
from assaylake.session import materialize
from assaylake.tables import Archive
from tests.support.archives import create_duckdb_views, write_archive
from tests.support.frames import create_df, tuples, values
from tests.support.rows import make_order, make_review, make_raw_row

REVIEWS_SCHEMA = (
    "review_comment_title string, review_comment_message string, is_low boolean"
)
PRODUCTS_SCHEMA = ", ".join(
    ["product_category_name string", *(f"{name} int" for name in MEASURE_COLUMNS)]
)
ORDERS_SCHEMA = """customer_state string, promised_days int, item_count bigint, farthest_km double, handover_hours double,
            actual_days int, is_late boolean"""

# SQL selecting the IDs of the rows that each query must score.
SCORED_ROWS_SQL = {
    queries.predict_delivery_days: "SELECT order_id FROM silver_orders WHERE order_purchase_timestamp >= '2024-07-01'",
    queries.predict_late_delivery: "SELECT order_id FROM silver_orders WHERE order_purchase_timestamp >= '2024-07-01'",
    queries.predict_low_review: """
        SELECT review_id FROM silver_reviews
        WHERE review_creation_date >= '2024-07-01' AND review_score BETWEEN 1 AND 5
          AND review_comment_message IS NOT NULL""",
    queries.predict_product_category: """
        SELECT product_id FROM silver_products
        WHERE product_category_name IS NULL OR product_id[-1] IN ('0', '1', '2')""",
}


def compute_roc_auc(predictions: list[tuple]) -> float:
    """Return the probability that a positive example outscores a negative one, counting ties as half."""
    positives, negatives = (
        np.array([score for _, label, score in predictions if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None]).mean() + 1) / 2


def test_delivery_days_model_beats_training_median_baseline(spark, typical_archive):
    sql = "SELECT median(days_to_delivery) FROM silver_orders WHERE order_purchase_timestamp < '2024-07-01'"
    (median,) = (
        create_duckdb_views(typical_archive)
        .execute(expand(f"WITH @archive {sql}"))
        .fetchone()
    )
    delivered = queries.predict_delivery_days(spark, typical_archive).dropna().collect()
    mae = statistics.mean(
        abs(row.predicted_days - row.actual_days) for row in delivered
    )
    assert mae <= 0.85 * statistics.mean(
        abs(median - row.actual_days) for row in delivered
    )


def test_late_delivery_model_meets_auc_threshold(spark, typical_archive):
    assert (
        compute_roc_auc(tuples(queries.predict_late_delivery(spark, typical_archive)))
        >= 0.75
    )


def test_low_review_model_meets_auc_threshold(spark, typical_archive):
    assert (
        compute_roc_auc(tuples(queries.predict_low_review(spark, typical_archive)))
        >= 0.8
    )


def test_category_model_meets_accuracy_threshold(spark, typical_archive):
    held_out = (
        queries.predict_product_category(spark, typical_archive).dropna().collect()
    )
    assert (
        statistics.mean(
            row.predicted_category == row.actual_category for row in held_out
        )
        >= 0.35
    )


@pytest.mark.parametrize("query", SCORED_ROWS_SQL, ids=lambda query: query.__name__)
def test_every_eligible_row_is_scored_on_dirty_data(spark, awkward_archive, query):
    predictions = tuples(query(spark, awkward_archive))
    expected = (
        create_duckdb_views(awkward_archive)
        .execute(expand(f"WITH @archive {SCORED_ROWS_SQL[query]}"))
        .fetchall()
    )
    assert [row[:1] for row in predictions] == sorted(expected)
    assert all(
        isinstance(score, str) or math.isfinite(score) for *_, score in predictions
    )


def test_saved_delivery_model_scores_unlabeled_rows_when_trained_without_late_orders(
    spark, tmp_path
):
    train_df = create_df(
        [("SP", 30, 1, 100.0 * days, 24.0, days, False) for days in range(1, 21)],
        ORDERS_SCHEMA,
    )
    LateDeliveryModel.fit(train_df, str(tmp_path))
    model = LateDeliveryModel.load(spark, str(tmp_path))

    new_orders_df = create_df(
        [{"farthest_km": 100.0}, {"farthest_km": 2000.0}], ORDERS_SCHEMA
    ).drop("actual_days", "is_late")
    (_, near_days), (_, far_days) = tuples(
        model.time.score(new_orders_df), "int(farthest_km)", "predicted_days"
    )
    assert near_days < 5 and far_days > 15
    assert all(
        0 <= risk < 0.05 for risk in values(model.score(new_orders_df), "late_risk")
    )


def test_saved_complaint_model_does_not_truncate_long_text(spark, tmp_path):
    ComplaintModel.fit(
        create_df(
            [(None, "Péssimo!", True), ("Ótimo", "", False)] * 10, REVIEWS_SCHEMA
        ),
        str(tmp_path / "model"),
    )
    model = ComplaintModel.load(spark, str(tmp_path / "model"))

    long_message = "enfim " * 20_000 + "PÉSSIMO"
    new_reviews_df = create_df(
        [(None, long_message, True), (None, "ótimo", False), (None, " ", None)],
        REVIEWS_SCHEMA,
    )
    risks = dict(tuples(model.score(new_reviews_df), "is_low", "low_risk"))
    assert 0 <= risks[False] < risks[None] < risks[True] <= 1


def test_saved_category_model_is_robust_to_feature_outliers(spark, tmp_path):
    sizes = {"pens": 10, "books": 100, "sofas": 1000}
    train_df = create_df(
        [
            (name, *[size + offset] * 7)
            for name, size in sizes.items()
            for offset in (0, 1)
        ],
        PRODUCTS_SCHEMA,
    )
    CategoryModel.fit(train_df, str(tmp_path / "model"))
    model = CategoryModel.load(spark, str(tmp_path / "model"))

    outliers_df = train_df.withColumns(
        {MEASURE_COLUMNS[0]: lit(2**31 - 1), MEASURE_COLUMNS[1]: lit(-1)}
    )
    for per_pass in (2, 3):
        assert (
            values(
                model.score(outliers_df, per_pass),
                "predicted_category = product_category_name",
            )
            == [True] * 6
        )


@pytest.mark.parametrize("prediction", PREDICTIONS.values(), ids=PREDICTIONS)
def test_model_trains_on_single_minimal_row(spark, lake, tmp_path, prediction):
    archive = write_archive(
        tmp_path,
        raw_orders=[
            make_order(
                order_delivered_customer_date="2024-01-01",
                order_estimated_delivery_date="2023-12-01",
            )
        ],
        raw_order_reviews=[make_review(review_comment_message="")],
        raw_products=[
            make_raw_row(product_id="p9", product_category_name="brinquedos")
        ],
    )
    train_df = materialize(prediction.rows(Archive(spark, archive)))
    (score,) = values(prediction.fit(lake, train_df).score(train_df), prediction.score)
    assert score == "brinquedos" or 0 <= score <= 1
