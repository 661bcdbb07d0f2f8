WITH @archive,
tested(name, check_id, severity, mostly, ingestion_ts, passes) AS (
    SELECT 'orders', 'order_status_in_set', 'critical', 1, ingestion_ts, order_status IN @statuses FROM silver_orders
    UNION ALL SELECT 'orders', 'days_to_delivery_plausible', 'warning', 0.99, ingestion_ts,
                     days_to_delivery BETWEEN 0 AND 90 FROM silver_orders
    UNION ALL SELECT 'orders', 'delivery_after_purchase', 'warning', 1, ingestion_ts,
                     order_delivered_customer_date >= order_purchase_timestamp FROM silver_orders
    UNION ALL SELECT 'orders', 'approval_after_purchase', 'warning', 1, ingestion_ts,
                     order_approved_at >= order_purchase_timestamp FROM silver_orders
    UNION ALL SELECT 'order_items', 'price_plausible', 'critical', 1, ingestion_ts,
                     price BETWEEN 0 AND 100000 FROM silver_items
    UNION ALL SELECT 'order_items', 'seller_id_not_null', 'critical', 1, ingestion_ts,
                     seller_id IS NOT NULL FROM silver_items
    UNION ALL SELECT 'order_items', 'order_item_id_plausible', 'warning', 1, ingestion_ts,
                     order_item_id BETWEEN 1 AND 100 FROM silver_items
    UNION ALL SELECT 'order_items', 'freight_plausible', 'warning', 0.999, ingestion_ts,
                     freight_value BETWEEN 0 AND 10000 FROM silver_items
    UNION ALL SELECT 'order_items', 'shipping_limit_present', 'warning', 0.99, ingestion_ts,
                     shipping_limit_date IS NOT NULL FROM silver_items
    UNION ALL SELECT 'order_payments', 'payment_type_in_set', 'critical', 1, ingestion_ts,
                     payment_type IN @payment_types FROM silver_payments
    UNION ALL SELECT 'order_payments', 'payment_value_plausible', 'critical', 1, ingestion_ts,
                     payment_value BETWEEN 0 AND 100000 FROM silver_payments
    UNION ALL SELECT 'order_payments', 'installments_plausible', 'warning', 0.999, ingestion_ts,
                     payment_installments BETWEEN 0 AND 24 FROM silver_payments
    UNION ALL SELECT 'order_reviews', 'review_score_in_range', 'critical', 1, ingestion_ts,
                     review_score BETWEEN 1 AND 5 FROM silver_reviews
    UNION ALL SELECT 'order_reviews', 'answer_after_creation', 'warning', 1, ingestion_ts,
                     review_answer_timestamp >= review_creation_date FROM silver_reviews
)
SELECT 'silver.fact_' || name AS asset, date_trunc('month', ingestion_ts)::DATE AS load_month, check_id, severity,
       count(passes) AS evaluated, count(*) FILTER (NOT passes) AS unexpected,
       evaluated - unexpected >= mostly * evaluated AS success
FROM tested
GROUP BY asset, load_month, check_id, severity, mostly
