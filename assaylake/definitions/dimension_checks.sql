customer_figures AS (
    SELECT 'customer_id_unique', 'critical', 1, @rows_meet{copies = 1}
    FROM (@copies_of{customer_id} FROM silver_customers)
    UNION ALL SELECT 'row_count_not_empty', 'critical', 1, @row_count{>= 1} FROM silver_customers
    UNION ALL SELECT 'customer_state_valid', 'warning', 1, @rows_meet{customer_state IN @state_codes}
              FROM silver_customers
),
seller_figures AS (
    SELECT 'seller_id_unique', 'critical', 1, @rows_meet{copies = 1} FROM (@copies_of{seller_id} FROM silver_sellers)
    UNION ALL SELECT 'row_count_not_empty', 'critical', 1, @row_count{>= 1} FROM silver_sellers
    UNION ALL SELECT 'seller_state_valid', 'warning', 1, @rows_meet{seller_state IN @state_codes} FROM silver_sellers
),
product_figures AS (
    SELECT 'product_id_unique', 'critical', 1, @rows_meet{copies = 1} FROM (@copies_of{product_id} FROM silver_products)
    UNION ALL SELECT 'row_count_not_empty', 'critical', 1, @row_count{>= 1} FROM silver_products
    UNION ALL SELECT 'category_mostly_present', 'warning', 0.99,
                     @rows_meet{product_category_name IS NOT NULL} FROM silver_products
    UNION ALL SELECT 'weight_plausible', 'warning', 0.99,
                     @rows_meet{product_weight_g BETWEEN 1 AND 100000} FROM silver_products
),
geolocation_figures AS (
    SELECT 'zip_prefix_unique', 'critical', 1,
           @rows_meet{copies = 1} FROM (@copies_of{geolocation_zip_code_prefix} FROM silver_geolocation)
    UNION ALL SELECT 'row_count_not_empty', 'critical', 1, @row_count{>= 1} FROM silver_geolocation
    UNION ALL SELECT 'lat_in_bbox', 'warning', 0.99, @rows_meet{geolocation_lat BETWEEN -34 AND 5}
              FROM silver_geolocation
    UNION ALL SELECT 'lng_in_bbox', 'warning', 0.99, @rows_meet{geolocation_lng BETWEEN -75 AND -33}
              FROM silver_geolocation
),
category_figures AS (
    SELECT 'category_name_unique', 'critical', 1,
           @rows_meet{copies = 1} FROM (@copies_of{product_category_name} FROM silver_categories)
    UNION ALL SELECT 'english_translation_present', 'critical', 1,
                     @rows_meet{product_category_name_english IS NOT NULL} FROM silver_categories
    UNION ALL SELECT 'row_count_in_range', 'warning', 1, @row_count{BETWEEN 50 AND 200} FROM silver_categories
),
dimension_figures AS (
    SELECT 'silver.dim_customer', * FROM customer_figures
    UNION ALL SELECT 'silver.dim_seller', * FROM seller_figures
    UNION ALL SELECT 'silver.dim_product', * FROM product_figures
    UNION ALL SELECT 'silver.dim_geolocation', * FROM geolocation_figures
    UNION ALL SELECT 'silver.dim_category', * FROM category_figures
),
dimension_checks AS @verdicts{dimension_figures}
