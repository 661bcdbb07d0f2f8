WITH @archive,
deliveries AS (
    SELECT date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
           coalesce(customer_state, 'unknown') AS customer_state,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM silver_orders LEFT JOIN silver_customers USING (customer_id)
)
SELECT week_start, customer_state, count(*) AS delivered_orders, count(*) FILTER (delay <= 0) AS on_time_orders,
       on_time_orders / delivered_orders AS on_time_rate, avg(delay) FILTER (delay > 0) AS avg_days_late
FROM deliveries
WHERE delay IS NOT NULL
GROUP BY week_start, customer_state
