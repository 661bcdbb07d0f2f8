WITH @archive,
staged AS (
    SELECT *,
           CASE WHEN order_status = 'created' THEN 1
                WHEN order_status = 'approved' THEN 2
                WHEN order_status IN ('invoiced', 'processing') THEN 3
                WHEN order_status = 'shipped' THEN 4
                WHEN order_status IN ('delivered', 'canceled', 'unavailable') THEN 5
                ELSE 0 END AS stage
    FROM typed_orders
    WHERE reason IS NULL
),
judged AS (SELECT *, stage < max(stage) OVER (PARTITION BY order_id ORDER BY arrival) AS refused FROM staged)
SELECT order_id, order_status, stage, days_to_delivery, ingestion_ts,
       count(*) FILTER (refused) OVER (PARTITION BY order_id) AS refused_rows
FROM judged
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stage DESC, arrival DESC) = 1
