WITH @archive, @fact_checks
SELECT * EXCLUDE (asset) FROM fact_checks WHERE asset = 'silver.fact_order_items'
