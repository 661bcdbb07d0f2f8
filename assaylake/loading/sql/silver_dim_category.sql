WITH @archive
SELECT product_category_name, product_category_name_english FROM silver_categories
