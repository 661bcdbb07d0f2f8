-- The event rows that meet a condition, as input to the silver fragment.
sent_orders AS (FROM raw_orders WHERE $1),
sent_items AS (FROM raw_order_items WHERE $1),
sent_payments AS (FROM raw_order_payments WHERE $1),
sent_reviews AS (FROM raw_order_reviews WHERE $1)
