-- The rows of all four feeds, with the feed's name and the typed key, which is null if any part of it is.
all_events AS (
    SELECT 'orders' AS feed, order_id AS key, ingestion_ts, reason FROM typed_orders
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, ingestion_ts, reason FROM typed_items
    UNION ALL SELECT 'order_payments', order_id || '/' || payment_sequential, ingestion_ts, reason FROM typed_payments
    UNION ALL SELECT 'order_reviews', review_id, ingestion_ts, reason FROM typed_reviews
)
