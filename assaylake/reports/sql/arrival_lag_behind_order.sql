WITH @archive,
parents AS (SELECT order_id, min(ingestion_ts) AS order_arrived FROM typed_orders WHERE reason IS NULL GROUP BY ALL),
children(feed, order_id, arrived) AS (
    SELECT 'order_items', order_id, min(ingestion_ts)
    FROM typed_items WHERE reason IS NULL GROUP BY order_id, order_item_id
    UNION ALL SELECT 'order_payments', order_id, min(ingestion_ts)
    FROM typed_payments WHERE reason IS NULL GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'order_reviews', order_id, min(ingestion_ts)
    FROM typed_reviews WHERE reason IS NULL GROUP BY order_id, review_id
    UNION ALL SELECT unnest(['order_items', 'order_payments', 'order_reviews']), NULL, NULL
),
lags AS (
    SELECT *, (epoch_us(arrived) - epoch_us(order_arrived)) / 3.6e9 AS lag_hours
    FROM children LEFT JOIN parents USING (order_id)
)
SELECT feed, count(arrived) AS children, count(arrived) - count(lag_hours) AS orphans,
       count(*) FILTER (lag_hours < 0) AS early, quantile_cont(lag_hours, 0.5) AS median_lag_hours,
       quantile_cont(lag_hours, 0.95) AS p95_lag_hours, max(lag_hours) AS max_lag_hours
FROM lags
GROUP BY feed
