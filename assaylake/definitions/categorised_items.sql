categorised_items AS (
    SELECT i.*, coalesce(product_category_name_english, 'unknown') AS category
    FROM silver_items i
    LEFT JOIN silver_products USING (product_id)
    LEFT JOIN silver_categories USING (product_category_name)
)
