WITH typed_columns(table_name, column_name, kind) AS (
    SELECT 'raw_orders', unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                                 'order_delivered_customer_date', 'order_estimated_delivery_date']), 'timestamp'
    UNION ALL SELECT 'raw_order_items', unnest(['order_item_id', 'shipping_limit_date', 'price', 'freight_value']),
                     unnest(['int', 'timestamp', 'money', 'money'])
    UNION ALL SELECT 'raw_order_payments', unnest(['payment_sequential', 'payment_installments', 'payment_value']),
                     unnest(['int', 'int', 'money'])
    UNION ALL SELECT 'raw_order_reviews', unnest(['review_score', 'review_creation_date', 'review_answer_timestamp']),
                     unnest(['int', 'timestamp', 'timestamp'])
    UNION ALL SELECT 'raw_products',
                     unnest(['product_name_lenght', 'product_description_lenght', 'product_photos_qty',
                             'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm']), 'int'
),
raw_rows(table_name, cells) AS (
    SELECT 'raw_orders', to_json(r) FROM raw_orders r
    UNION ALL SELECT 'raw_order_items', to_json(r) FROM raw_order_items r
    UNION ALL SELECT 'raw_order_payments', to_json(r) FROM raw_order_payments r
    UNION ALL SELECT 'raw_order_reviews', to_json(r) FROM raw_order_reviews r
    UNION ALL SELECT 'raw_products', to_json(r) FROM raw_products r
),
texts AS (
    SELECT table_name, column_name, kind, cells ->> column_name AS text, count(cells) AS copies
    FROM typed_columns LEFT JOIN raw_rows USING (table_name)
    GROUP BY ALL
),
judged AS (
    SELECT *, text IS NOT NULL AND CASE kind WHEN 'timestamp' THEN (@timestamp{text}) IS NULL
                                             WHEN 'int' THEN (@int{text}) IS NULL
                                             ELSE (@money{text}) IS NULL END AS lost
    FROM texts
)
SELECT table_name, column_name, sum(if(text IS NULL, copies, 0))::BIGINT AS null_rows,
       sum(if(lost, copies, 0))::BIGINT AS unreadable_rows,
       sum(if(text IS NULL OR lost, 0, copies))::BIGINT AS readable_rows,
       first(text ORDER BY copies DESC, text) FILTER (lost) AS top_unreadable,
       max(if(lost, copies, 0)) AS top_unreadable_rows
FROM judged
GROUP BY table_name, column_name
