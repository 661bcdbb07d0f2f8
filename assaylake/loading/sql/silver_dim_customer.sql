WITH @archive
SELECT * EXCLUDE (ingestion_ts, reason, arrival) FROM silver_customers
