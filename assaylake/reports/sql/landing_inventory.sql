WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, csv_text ORDER BY landed_at, file_path) AS sending
    FROM landing_files
)
SELECT feed, regexp_replace(file_path, '/?[^/]*$', '') AS folder, count(*) AS file_count,
       sum(strlen(csv_text))::BIGINT AS total_bytes, count(*) FILTER (csv_text = '') AS empty_files,
       count(*) FILTER (csv_text != '' AND sending > 1) AS resent_files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM numbered
GROUP BY ALL
