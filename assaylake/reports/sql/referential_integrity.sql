WITH @archive
SELECT 'orders' AS child, 'customer' AS parent,
       @orphans FROM (SELECT customer_id AS key, key IN (SELECT customer_id FROM silver_customers) AS known
                      FROM silver_orders)
UNION ALL SELECT 'order_items', 'orders',
       @orphans FROM (SELECT order_id AS key, key IN (SELECT order_id FROM silver_orders) AS known FROM silver_items)
UNION ALL SELECT 'order_payments', 'orders',
       @orphans FROM (SELECT order_id AS key, key IN (SELECT order_id FROM silver_orders) AS known FROM silver_payments)
UNION ALL SELECT 'order_reviews', 'orders',
       @orphans FROM (SELECT order_id AS key, key IN (SELECT order_id FROM silver_orders) AS known FROM silver_reviews)
UNION ALL SELECT 'order_items', 'product',
       @orphans FROM (SELECT product_id AS key, key IN (SELECT product_id FROM silver_products) AS known
                      FROM silver_items)
UNION ALL SELECT 'order_items', 'seller',
       @orphans FROM (SELECT seller_id AS key, key IN (SELECT seller_id FROM silver_sellers) AS known FROM silver_items)
UNION ALL SELECT 'product', 'category',
       @orphans FROM (SELECT product_category_name AS key,
                             key IN (SELECT product_category_name FROM silver_categories) AS known FROM silver_products)
UNION ALL SELECT 'customer', 'geolocation',
       @orphans FROM (SELECT customer_zip_code_prefix AS key,
                             key IN (SELECT geolocation_zip_code_prefix FROM silver_geolocation) AS known
                      FROM silver_customers)
UNION ALL SELECT 'seller', 'geolocation',
       @orphans FROM (SELECT seller_zip_code_prefix AS key,
                             key IN (SELECT geolocation_zip_code_prefix FROM silver_geolocation) AS known
                      FROM silver_sellers)
