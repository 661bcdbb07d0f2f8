WITH @archive,
order_rows AS (FROM typed_orders WHERE reason IS NULL),
payment_rows AS (FROM typed_payments WHERE reason IS NULL),
waits AS (
    SELECT order_id, min(ingestion_ts) AS first_seen, min(ingestion_ts) + INTERVAL 72 HOUR AS deadline
    FROM order_rows
    GROUP BY order_id
)
SELECT *
FROM waits
WHERE deadline < (SELECT max(ingestion_ts) FROM order_rows)
  AND deadline < (SELECT max(ingestion_ts) FROM payment_rows)
  AND NOT EXISTS (FROM payment_rows p WHERE p.order_id = waits.order_id AND p.ingestion_ts <= deadline)
