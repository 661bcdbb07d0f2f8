WITH @latest_snapshots,
keyed(table_name, first_part, second_part) AS (
    SELECT 'raw_orders', order_id, NULL FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', order_id, payment_sequential FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', review_id, NULL FROM raw_order_reviews
    UNION ALL SELECT 'raw_customers', customer_id, NULL FROM latest_customers
    UNION ALL SELECT 'raw_products', product_id, NULL FROM latest_products
    UNION ALL SELECT 'raw_sellers', seller_id, NULL FROM latest_sellers
    UNION ALL SELECT 'raw_geolocation', geolocation_zip_code_prefix, NULL FROM latest_geolocation
    UNION ALL SELECT 'raw_categories', product_category_name, NULL FROM latest_categories
    UNION ALL SELECT unnest(['raw_orders', 'raw_order_items', 'raw_order_payments', 'raw_order_reviews',
                             'raw_customers', 'raw_products', 'raw_sellers', 'raw_geolocation', 'raw_categories']),
                     NULL, NULL
),
key_sizes AS (
    SELECT table_name, count(coalesce(first_part, second_part)) AS size
    FROM keyed
    GROUP BY table_name, first_part, second_part
)
SELECT table_name, sum(size)::BIGINT AS evaluated, sum(if(size > 1, size, 0))::BIGINT AS unexpected,
       count(*) FILTER (size > 1) AS repeated_keys, max(size) AS largest_group, unexpected = 0 AS success
FROM key_sizes
GROUP BY table_name
