WITH @archive
SELECT order_purchase_timestamp::DATE AS order_date, order_status, count(DISTINCT order_id) AS order_count,
       count(order_item_id) AS item_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight, revenue::DOUBLE / order_count AS avg_order_revenue
FROM silver_orders
LEFT JOIN silver_items USING (order_id)
GROUP BY order_date, order_status
