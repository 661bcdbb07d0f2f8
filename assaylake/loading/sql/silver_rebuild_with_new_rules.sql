WITH @archive,
stricter AS (
    SELECT * REPLACE (
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase'
             WHEN order_delivered_customer_date < order_purchase_timestamp
             THEN 'delivered_before_purchase' END AS reason
    )
    FROM typed_orders
),
rebuilt AS (FROM stricter @last_valid_per{order_id})
SELECT former.order_id, judged.reason, if(rebuilt.order_id IS NULL, 'removed', 'reverted') AS outcome,
       former.order_status AS old_status, rebuilt.order_status AS new_status, rebuilt.ingestion_ts AS new_ingestion_ts
FROM silver_orders former
JOIN stricter judged ON judged.arrival = former.arrival
LEFT JOIN rebuilt ON rebuilt.order_id = former.order_id
WHERE judged.reason IS NOT NULL
