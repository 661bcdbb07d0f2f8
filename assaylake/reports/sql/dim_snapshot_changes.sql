WITH @archive,
sent(dimension, key, content, ingestion_ts, reason, arrival) AS (
    SELECT 'customer', customer_id, [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state],
           ingestion_ts, reason, arrival
    FROM typed_customers
    UNION ALL
    SELECT 'product', product_id,
           [product_category_name] || [product_name_lenght, product_description_lenght, product_photos_qty,
                                       product_weight_g, product_length_cm, product_height_cm,
                                       product_width_cm]::VARCHAR[],
           ingestion_ts, reason, arrival
    FROM typed_products
    UNION ALL
    SELECT 'seller', seller_id, [seller_zip_code_prefix, seller_city, seller_state], ingestion_ts, reason, arrival
    FROM typed_sellers
    UNION ALL
    SELECT 'category', product_category_name, [product_category_name_english], ingestion_ts, reason, arrival
    FROM typed_categories
),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY dimension ORDER BY ingestion_ts) AS snapshot_no FROM sent),
states AS (SELECT dimension, snapshot_no, key, content FROM numbered @last_valid_per{dimension, snapshot_no, key}),
pairs AS (
    FROM states
    FULL JOIN (SELECT dimension, snapshot_no + 1 AS snapshot_no, key, content AS former FROM states)
    USING (dimension, snapshot_no, key)
)
SELECT dimension, ingestion_ts AS snapshot_ts,
       count(content) FILTER (former IS NULL) AS added, count(former) FILTER (content IS NULL) AS removed,
       count(content) FILTER (former IS NOT NULL AND content IS DISTINCT FROM former) AS changed,
       count(content) FILTER (content IS NOT DISTINCT FROM former) AS unchanged
FROM (SELECT DISTINCT dimension, snapshot_no, ingestion_ts FROM numbered)
LEFT JOIN pairs USING (dimension, snapshot_no)
GROUP BY ALL
