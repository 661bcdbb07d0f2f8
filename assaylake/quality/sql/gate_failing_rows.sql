WITH @archive
SELECT 'price_plausible' AS check_id, order_id, order_item_id, 'critical' AS severity,
       price::DECIMAL(12, 2) AS bad_value
FROM silver_items WHERE price NOT BETWEEN 0 AND 100000
UNION ALL SELECT 'seller_id_not_null', order_id, order_item_id, 'critical', NULL
FROM silver_items WHERE seller_id IS NULL
UNION ALL SELECT 'order_item_id_plausible', order_id, order_item_id, 'warning', order_item_id
FROM silver_items WHERE order_item_id NOT BETWEEN 1 AND 100
UNION ALL SELECT 'freight_plausible', order_id, order_item_id, 'warning', freight_value
FROM silver_items WHERE freight_value NOT BETWEEN 0 AND 10000
UNION ALL SELECT 'shipping_limit_present', order_id, order_item_id, 'warning', NULL
FROM silver_items WHERE shipping_limit_date IS NULL
