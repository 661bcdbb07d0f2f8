WITH @archive, @fact_measures,
measures AS (
    SELECT column_name, value::DOUBLE AS value, ingestion_ts FROM fact_measures
    UNION ALL SELECT 'product_weight_g', product_weight_g, ingestion_ts FROM silver_products
    UNION ALL SELECT 'product_weight_g', NULL, NULL
)
SELECT column_name, count(ingestion_ts) AS row_count, count(ingestion_ts) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.99) AS p99_value
FROM measures
GROUP BY column_name
