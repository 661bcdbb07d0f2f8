WITH @archive,
rules(table_name, reason, rejected_rows, breaking_rows, total_rows) AS (
    SELECT 'raw_orders', @rejected_as{order_id_null}, @nulls_in{order_id} FROM typed_orders
    UNION ALL SELECT 'raw_orders', @rejected_as{customer_id_null}, @nulls_in{customer_id} FROM typed_orders
    UNION ALL SELECT 'raw_orders', @rejected_as{order_status_null}, @nulls_in{order_status} FROM typed_orders
    UNION ALL SELECT 'raw_orders', @rejected_as{purchase_ts_unparseable},
                     @nulls_in{order_purchase_timestamp} FROM typed_orders
    UNION ALL SELECT 'raw_order_items', @rejected_as{order_id_null}, @nulls_in{order_id} FROM typed_items
    UNION ALL SELECT 'raw_order_items', @rejected_as{order_item_id_null}, @nulls_in{order_item_id} FROM typed_items
    UNION ALL SELECT 'raw_order_items', @rejected_as{product_id_null}, @nulls_in{product_id} FROM typed_items
    UNION ALL SELECT 'raw_order_items', @rejected_as{price_unparseable}, @nulls_in{price} FROM typed_items
    UNION ALL SELECT 'raw_order_payments', @rejected_as{order_id_null}, @nulls_in{order_id} FROM typed_payments
    UNION ALL SELECT 'raw_order_payments', @rejected_as{payment_sequential_null},
                     @nulls_in{payment_sequential} FROM typed_payments
    UNION ALL SELECT 'raw_order_payments', @rejected_as{payment_value_unparseable},
                     @nulls_in{payment_value} FROM typed_payments
    UNION ALL SELECT 'raw_order_reviews', @rejected_as{review_id_null}, @nulls_in{review_id} FROM typed_reviews
    UNION ALL SELECT 'raw_order_reviews', @rejected_as{order_id_null}, @nulls_in{order_id} FROM typed_reviews
    UNION ALL SELECT 'raw_order_reviews', @rejected_as{review_score_unparseable}, @nulls_in{review_score}
              FROM typed_reviews
    UNION ALL SELECT 'raw_customers', @rejected_as{customer_id_null}, @nulls_in{customer_id} FROM typed_customers
    UNION ALL SELECT 'raw_products', @rejected_as{product_id_null}, @nulls_in{product_id} FROM typed_products
    UNION ALL SELECT 'raw_sellers', @rejected_as{seller_id_null}, @nulls_in{seller_id} FROM typed_sellers
    UNION ALL SELECT 'raw_categories', @rejected_as{category_name_null},
                     @nulls_in{product_category_name} FROM typed_categories
    UNION ALL SELECT 'raw_geolocation', 'zip_prefix_null', count(*) - count(geolocation_zip_code_prefix),
                     @nulls_in{geolocation_zip_code_prefix} FROM raw_geolocation
)
SELECT *, rejected_rows / nullif(total_rows, 0) AS rejected_share FROM rules
