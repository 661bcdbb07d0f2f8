WITH @replayed_events, @silver_facts, @latest_snapshots, @csv_dimensions{latest}, @core_marts,
jobs(step, after_job, tables_gated) AS (VALUES (1, 'events', 4), (2, 'dimensions', 9), (3, 'gold', 11)),
loads(step, source, silver, bronze_rows, rejected_rows, silver_rows) AS (
    SELECT 1, 'orders', 'fact_', count(*), count(reason), (SELECT count(*) FROM silver_orders) FROM typed_orders
    UNION ALL
    SELECT 1, 'order_items', 'fact_', count(*), count(reason), (SELECT count(*) FROM silver_items) FROM typed_items
    UNION ALL
    SELECT 1, 'order_payments', 'fact_', count(*), count(reason), (SELECT count(*) FROM silver_payments)
    FROM typed_payments
    UNION ALL
    SELECT 1, 'order_reviews', 'fact_', count(*), count(reason), (SELECT count(*) FROM silver_reviews)
    FROM typed_reviews
    UNION ALL SELECT 2, 'customer', 'dim_', count(*), count(reason), count(DISTINCT customer_id) FROM typed_customers
    UNION ALL SELECT 2, 'product', 'dim_', count(*), count(reason), count(DISTINCT product_id) FROM typed_products
    UNION ALL SELECT 2, 'seller', 'dim_', count(*), count(reason), count(DISTINCT seller_id) FROM typed_sellers
    UNION ALL
    SELECT 2, 'category', 'dim_', count(*), count(reason), count(DISTINCT product_category_name) FROM typed_categories
    UNION ALL
    SELECT 2, 'geolocation', 'dim_', (SELECT count(*) FROM latest_geolocation), count(reason),
           count(DISTINCT geolocation_zip_code_prefix)
    FROM typed_geolocation
),
sizes(step, table_name, row_count) AS (
    SELECT step, 'bronze.' || source, bronze_rows FROM loads
    UNION ALL SELECT step, 'quarantine.' || silver || source, rejected_rows FROM loads
    UNION ALL SELECT step, 'silver.' || silver || source, silver_rows FROM loads
    UNION ALL SELECT 3, 'gold.daily_orders', count(*) FROM daily_orders
    UNION ALL SELECT 3, 'gold.delivery_performance', count(*) FROM delivery_performance
)
SELECT after_job, table_name, row_count FROM jobs JOIN sizes ON sizes.step <= jobs.step WHERE row_count > 0
UNION ALL SELECT after_job, 'dq.run_results', tables_gated FROM jobs
