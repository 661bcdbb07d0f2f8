-- dated_*: the event rows that a replay can date. sent_*: the same rows in bronze, as input to the silver fragment.
dated_orders AS (
    SELECT *, (@timestamp{order_purchase_timestamp})::DATE AS event_date FROM raw_orders WHERE event_date IS NOT NULL
),
order_dates AS (SELECT order_id, min(event_date) AS event_date FROM dated_orders GROUP BY order_id),
dated_items AS (FROM raw_order_items JOIN order_dates USING (order_id)),
dated_payments AS (FROM raw_order_payments JOIN order_dates USING (order_id)),
dated_reviews AS (
    SELECT *, (@timestamp{review_creation_date})::DATE AS event_date FROM raw_order_reviews WHERE event_date IS NOT NULL
),
sent_orders AS @through_csv{(SELECT * EXCLUDE (event_date) FROM dated_orders)},
sent_items AS @through_csv{(SELECT * EXCLUDE (event_date) FROM dated_items)},
sent_payments AS @through_csv{(SELECT * EXCLUDE (event_date) FROM dated_payments)},
sent_reviews AS @through_csv{(SELECT * EXCLUDE (event_date) FROM dated_reviews)}
