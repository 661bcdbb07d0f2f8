WITH @archive,
changes AS (
    SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY arrival) AS from_status
    FROM typed_orders
    WHERE reason IS NULL
    QUALIFY from_status IS DISTINCT FROM order_status
)
SELECT order_id, (row_number() OVER steps)::INT AS step_no, from_status, order_status AS to_status,
       ingestion_ts AS changed_at,
       (epoch_us(ingestion_ts) - epoch_us(lag(ingestion_ts) OVER steps)) / 3.6e9 AS hours_in_previous
FROM changes
WINDOW steps AS (PARTITION BY order_id ORDER BY arrival)
