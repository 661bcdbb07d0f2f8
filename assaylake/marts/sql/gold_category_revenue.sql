WITH @archive, @categorised_items,
sales AS (
    SELECT order_id, price, category AS name, strftime(order_purchase_timestamp, '%Y-%m') AS bought_in
    FROM categorised_items JOIN silver_orders USING (order_id)
)
SELECT ['month_category', 'month', 'category', 'total'][grouping(bought_in, name) + 1] AS grain,
       coalesce(bought_in, 'all') AS period, coalesce(name, 'all') AS category,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY CUBE (bought_in, name)
HAVING count(*) > 0
