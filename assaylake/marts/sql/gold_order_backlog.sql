WITH @archive,
live AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS delivered,
           order_estimated_delivery_date::DATE AS estimated
    FROM silver_orders
    WHERE order_status NOT IN ('canceled', 'unavailable')
),
calendar AS (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS backlog_date FROM live),
order_days AS (
    SELECT *, delivered IS NULL OR delivered > backlog_date AS is_open FROM calendar JOIN live ON bought <= backlog_date
)
SELECT backlog_date, count(*) FILTER (bought = backlog_date) AS placed_orders, count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND estimated < backlog_date) AS overdue_orders
FROM order_days
GROUP BY backlog_date
