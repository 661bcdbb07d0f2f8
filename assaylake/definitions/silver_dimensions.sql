-- typed_*: every row with its quarantine reason and its place in arrival order. silver_*: each key's last valid row.
typed_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, @title{r.customer_city} AS customer_city,
           upper(r.customer_state) AS customer_state, ingestion_ts,
           CASE WHEN customer_id IS NULL THEN 'customer_id_null' END AS reason,
           row_number() OVER (
               ORDER BY ingestion_ts, source_file, r.customer_unique_id NULLS FIRST,
                        r.customer_zip_code_prefix NULLS FIRST, r.customer_city NULLS FIRST,
                        r.customer_state NULLS FIRST
           ) AS arrival
    FROM sent_customers r
),
typed_products AS (
    SELECT product_id, product_category_name, @int{r.product_name_lenght} AS product_name_lenght,
           @int{r.product_description_lenght} AS product_description_lenght,
           @int{r.product_photos_qty} AS product_photos_qty, @int{r.product_weight_g} AS product_weight_g,
           @int{r.product_length_cm} AS product_length_cm, @int{r.product_height_cm} AS product_height_cm,
           @int{r.product_width_cm} AS product_width_cm, ingestion_ts,
           CASE WHEN product_id IS NULL THEN 'product_id_null' END AS reason,
           row_number() OVER (
               ORDER BY ingestion_ts, source_file, r.product_category_name NULLS FIRST,
                        r.product_name_lenght NULLS FIRST, r.product_description_lenght NULLS FIRST,
                        r.product_photos_qty NULLS FIRST, r.product_weight_g NULLS FIRST,
                        r.product_length_cm NULLS FIRST,
                        r.product_height_cm NULLS FIRST, r.product_width_cm NULLS FIRST
           ) AS arrival
    FROM sent_products r
),
typed_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, @title{r.seller_city} AS seller_city,
           upper(r.seller_state) AS seller_state,
           ingestion_ts, CASE WHEN seller_id IS NULL THEN 'seller_id_null' END AS reason,
           row_number() OVER (
               ORDER BY ingestion_ts, source_file, r.seller_zip_code_prefix NULLS FIRST, r.seller_city NULLS FIRST,
                        r.seller_state NULLS FIRST
           ) AS arrival
    FROM sent_sellers r
),
typed_geolocation AS (
    SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
           avg(geolocation_lng) AS geolocation_lng,
           @title{min(geolocation_city)} AS geolocation_city, upper(min(geolocation_state)) AS geolocation_state,
           ingestion_ts AS arrival, CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'zip_prefix_null' END AS reason
    FROM sent_geolocation
    GROUP BY geolocation_zip_code_prefix, ingestion_ts
),
typed_categories AS (
    SELECT product_category_name, product_category_name_english, ingestion_ts,
           CASE WHEN product_category_name IS NULL THEN 'category_name_null' END AS reason,
           row_number() OVER (ORDER BY ingestion_ts, source_file, product_category_name_english NULLS FIRST) AS arrival
    FROM sent_categories
),
silver_customers AS (FROM typed_customers @last_valid_per{customer_id}),
silver_products AS (FROM typed_products @last_valid_per{product_id}),
silver_sellers AS (FROM typed_sellers @last_valid_per{seller_id}),
silver_geolocation AS (FROM typed_geolocation @last_valid_per{geolocation_zip_code_prefix}),
silver_categories AS (FROM typed_categories @last_valid_per{product_category_name})
