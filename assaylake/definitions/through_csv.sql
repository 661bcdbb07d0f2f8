-- A table of text columns after it is loaded from CSV, which makes empty text null.
(SELECT nullif(COLUMNS(* EXCLUDE (ingestion_ts)), ''), ingestion_ts FROM $1)
