WITH @archive,
observed(column_name, value, ingestion_ts) AS (
    SELECT 'order_status', order_status, ingestion_ts FROM typed_orders WHERE reason IS NULL
    UNION ALL SELECT 'payment_type', payment_type, ingestion_ts FROM typed_payments WHERE reason IS NULL
    UNION ALL SELECT 'review_score', review_score::VARCHAR, ingestion_ts FROM typed_reviews WHERE reason IS NULL
),
counts AS (
    SELECT column_name, value, date_trunc('month', ingestion_ts)::DATE AS seen_in, count(*) AS copies
    FROM observed
    GROUP BY ALL
),
shares AS (SELECT *, copies / sum(copies) OVER (PARTITION BY column_name, seen_in) AS share FROM counts),
months AS (
    SELECT column_name, seen_in AS load_month, sum(copies)::BIGINT AS row_count,
           lag(seen_in) OVER (PARTITION BY column_name ORDER BY seen_in) AS compared_with
    FROM counts
    GROUP BY column_name, seen_in
),
per_value AS (
    SELECT column_name, load_month, row_count, compared_with, value, min(seen_in) AS first_seen,
           sum(CASE seen_in WHEN load_month THEN share WHEN compared_with THEN -share ELSE 0 END) AS shift
    FROM months JOIN shares USING (column_name)
    GROUP BY ALL
)
SELECT column_name, load_month, row_count, sum(abs(shift)) FILTER (compared_with IS NOT NULL) / 2 AS distance,
       count(*) FILTER (first_seen = load_month) AS new_values
FROM per_value
GROUP BY ALL
