WITH @archive
SELECT order_purchase_timestamp::DATE AS order_date, order_status, count(*) AS order_count,
       max(ingestion_ts) AS last_ingestion_ts
FROM silver_orders
GROUP BY ALL
