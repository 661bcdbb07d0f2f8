WITH @archive,
medians AS (
    SELECT product_id, count(*) AS product_items, median(price::DECIMAL(11, 3)) AS median_price
    FROM silver_items
    GROUP BY product_id
)
SELECT order_id, order_item_id, product_id, price, median_price, product_items,
       if(price > median_price, 'high', 'low') AS direction
FROM silver_items JOIN medians USING (product_id)
WHERE product_items >= 5 AND median_price > 0 AND (price > 5 * median_price OR 5 * price < median_price)
