WITH @archive
SELECT * EXCLUDE (ingestion_ts, source_file, reason, arrival) FROM silver_items
