customer_states AS (FROM typed_customers @last_valid_per{customer_id, ingestion_ts}),
customer_changes AS (
    SELECT *, [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state] AS attributes
    FROM customer_states
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY ingestion_ts)
),
customer_history AS (
    SELECT customer_id, (row_number() OVER timeline)::INT AS version_no,
           customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           ingestion_ts AS valid_from, lead(ingestion_ts) OVER timeline AS valid_to, valid_to IS NULL AS is_current
    FROM customer_changes
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY ingestion_ts)
)
