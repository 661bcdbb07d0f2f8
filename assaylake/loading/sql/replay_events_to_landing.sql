WITH @replayed_events,
dated AS (
    SELECT 'orders' AS feed, event_date FROM dated_orders
    UNION ALL SELECT 'order_items', event_date FROM dated_items
    UNION ALL SELECT 'order_payments', event_date FROM dated_payments
    UNION ALL SELECT 'order_reviews', event_date FROM dated_reviews
),
batched AS (
    SELECT feed, min(event_date) OVER () AS day_zero, ((event_date - day_zero) // 7)::INT AS batch_id FROM dated
)
SELECT feed, batch_id, day_zero + 7 * batch_id AS window_start, count(*) AS row_count
FROM batched
GROUP BY ALL
