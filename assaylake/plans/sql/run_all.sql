WITH @replayed_events, @silver_facts, @csv_dimensions{raw}, @core_marts, @fact_checks, @dimension_checks, @mart_checks,
all_checks AS (FROM fact_checks UNION ALL FROM dimension_checks UNION ALL FROM mart_checks),
sizes AS (
    SELECT 'silver.fact_orders' AS asset, count(*) AS row_count FROM silver_orders
    UNION ALL SELECT 'silver.fact_order_items', count(*) FROM silver_items
    UNION ALL SELECT 'silver.fact_order_payments', count(*) FROM silver_payments
    UNION ALL SELECT 'silver.fact_order_reviews', count(*) FROM silver_reviews
    UNION ALL SELECT 'silver.dim_customer', count(*) FROM silver_customers
    UNION ALL SELECT 'silver.dim_product', count(*) FROM silver_products
    UNION ALL SELECT 'silver.dim_seller', count(*) FROM silver_sellers
    UNION ALL SELECT 'silver.dim_geolocation', count(*) FROM silver_geolocation
    UNION ALL SELECT 'silver.dim_category', count(*) FROM silver_categories
    UNION ALL SELECT 'gold.daily_orders', count(*) FROM daily_orders
    UNION ALL SELECT 'gold.delivery_performance', count(*) FROM delivery_performance
),
gated AS (
    SELECT *, asset LIKE 'gold.%'
              AND bool_or(status = 'failed' AND (asset = 'silver.fact_orders' OR asset LIKE 'silver.dim%'))
                  OVER () AS blocked
    FROM sizes JOIN @gate_status{all_checks} USING (asset)
)
SELECT * EXCLUDE (blocked) FROM gated WHERE NOT blocked
UNION ALL SELECT asset, NULL, NULL, NULL, 'skipped' FROM gated WHERE blocked
