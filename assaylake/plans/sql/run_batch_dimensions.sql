WITH @csv_dimensions{raw}, @latest_snapshots, @dimension_checks,
sizes(asset, bronze_rows, quarantined_rows, silver_rows) AS (
    SELECT 'silver.dim_customer', (SELECT count(*) FROM latest_customers), count(reason), count(DISTINCT customer_id)
    FROM typed_customers
    UNION ALL
    SELECT 'silver.dim_product', (SELECT count(*) FROM latest_products), count(reason), count(DISTINCT product_id)
    FROM typed_products
    UNION ALL
    SELECT 'silver.dim_seller', (SELECT count(*) FROM latest_sellers), count(reason), count(DISTINCT seller_id)
    FROM typed_sellers
    UNION ALL
    SELECT 'silver.dim_geolocation', (SELECT count(*) FROM latest_geolocation), count(reason),
           count(DISTINCT geolocation_zip_code_prefix)
    FROM typed_geolocation
    UNION ALL
    SELECT 'silver.dim_category', (SELECT count(*) FROM latest_categories), count(reason),
           count(DISTINCT product_category_name)
    FROM typed_categories
)
SELECT * FROM sizes JOIN @gate_status{dimension_checks} USING (asset)
