WITH @archive
SELECT * EXCLUDE (reason, ingestion_ts, source_file, arrival), reason AS quarantine_reason, ingestion_ts, source_file
FROM typed_orders
WHERE reason IS NOT NULL
