WITH @archive,
checked(column_name, bad_value, declared, ingestion_ts) AS (
    SELECT 'order_status', order_status, order_status IN @statuses, ingestion_ts FROM silver_orders
    UNION ALL SELECT 'payment_type', payment_type, payment_type IN @payment_types, ingestion_ts FROM silver_payments
    UNION ALL SELECT 'customer_state', customer_state, customer_state IN @state_codes, ingestion_ts
              FROM silver_customers
    UNION ALL SELECT 'seller_state', seller_state, seller_state IN @state_codes, ingestion_ts FROM silver_sellers
)
SELECT column_name, bad_value, count(*) AS row_count, count(*) / any_value(value_rows) AS share,
       min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen
FROM (SELECT *, count(bad_value) OVER (PARTITION BY column_name) AS value_rows FROM checked)
WHERE NOT declared
GROUP BY column_name, bad_value
