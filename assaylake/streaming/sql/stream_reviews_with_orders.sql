WITH @archive
SELECT DISTINCT review_id, order_id, review_score, days_to_delivery,
       r.ingestion_ts AS review_ingestion_ts, o.ingestion_ts AS order_ingestion_ts
FROM typed_reviews r
JOIN typed_orders o USING (order_id)
WHERE r.reason IS NULL AND o.reason IS NULL AND order_status = 'delivered'
  AND r.ingestion_ts BETWEEN o.ingestion_ts - INTERVAL 7 DAY AND o.ingestion_ts + INTERVAL 30 DAY
