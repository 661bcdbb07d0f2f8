daily_orders AS (
    SELECT order_purchase_timestamp::DATE AS order_date, order_status, count(*) AS order_count
    FROM silver_orders
    GROUP BY ALL
),
delivery_performance AS (
    SELECT date_trunc('week', order_purchase_timestamp)::TIMESTAMP AS week_start,
           avg(days_to_delivery) AS avg_days_to_delivery,
           quantile_cont(days_to_delivery::DOUBLE, 0.95) AS p95_days_to_delivery,
           count(*) AS delivered_orders
    FROM silver_orders
    WHERE days_to_delivery IS NOT NULL
    GROUP BY ALL
)
