SELECT * EXCLUDE (ingestion_ts, source_file), min(ingestion_ts) AS first_ingestion_ts
FROM raw_order_items
GROUP BY ALL
