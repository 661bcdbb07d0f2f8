WITH @archive,
null_counts AS (
    SELECT 'silver.fact_orders' AS asset, * FROM @null_counts{silver_orders}
    UNION ALL SELECT 'silver.fact_order_items', * FROM @null_counts{silver_items}
    UNION ALL SELECT 'silver.fact_order_payments', * FROM @null_counts{silver_payments}
    UNION ALL SELECT 'silver.fact_order_reviews', * FROM @null_counts{silver_reviews}
)
SELECT asset, column_name, column_name NOT IN ('review_comment_title', 'review_comment_message') AS declared,
       CASE WHEN declared THEN column_name NOT IN (
           'order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_item_id', 'product_id',
           'seller_id', 'price', 'payment_sequential', 'payment_type', 'payment_value', 'review_id', 'review_score'
       ) END AS nullable,
       null_rows,
       CASE WHEN NOT declared THEN 'undeclared' WHEN NOT nullable AND null_rows > 0 THEN 'null_violation'
            ELSE 'ok' END AS finding
FROM null_counts
WHERE column_name NOT IN ('ingestion_ts', 'source_file', 'reason', 'arrival')
