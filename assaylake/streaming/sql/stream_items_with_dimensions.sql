WITH @archive
SELECT order_id, order_item_id, i.product_id, i.seller_id, price, i.ingestion_ts,
       product_category_name_english AS category, seller_state,
       p.product_id IS NOT NULL AS product_known, s.seller_id IS NOT NULL AS seller_known
FROM typed_items i
LEFT JOIN silver_products p ON p.product_id = i.product_id
LEFT JOIN silver_categories USING (product_category_name)
LEFT JOIN silver_sellers s ON s.seller_id = i.seller_id
WHERE i.reason IS NULL
