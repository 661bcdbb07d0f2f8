-- Every value of the measures in the silver facts. Rows without a load time keep the measures of empty tables in sight.
fact_measures(column_name, value, ingestion_ts) AS (
    SELECT 'days_to_delivery', days_to_delivery::DECIMAL(12, 2), ingestion_ts FROM silver_orders
    UNION ALL SELECT 'price', price, ingestion_ts FROM silver_items
    UNION ALL SELECT 'freight_value', freight_value, ingestion_ts FROM silver_items
    UNION ALL SELECT 'payment_value', payment_value, ingestion_ts FROM silver_payments
    UNION ALL SELECT 'payment_installments', payment_installments, ingestion_ts FROM silver_payments
    UNION ALL SELECT 'review_score', review_score, ingestion_ts FROM silver_reviews
    UNION ALL SELECT unnest(['days_to_delivery', 'price', 'freight_value', 'payment_value', 'payment_installments',
                             'review_score']), NULL, NULL
)
