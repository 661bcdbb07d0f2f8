WITH @archive, @fact_measures,
bounds AS (
    SELECT column_name, list(value ORDER BY value) AS sorted,
           sorted[len(sorted) // 200 + 1] AS lower_bound, sorted[len(sorted) - len(sorted) // 200] AS upper_bound
    FROM fact_measures
    WHERE value IS NOT NULL AND ingestion_ts < '2024-07-01'
    GROUP BY column_name
)
SELECT column_name, count(value) FILTER (ingestion_ts < '2024-07-01') AS train_values, lower_bound, upper_bound,
       count(value) FILTER (ingestion_ts >= '2024-07-01') AS test_values,
       count(value) FILTER (ingestion_ts >= '2024-07-01'
                            AND value NOT BETWEEN lower_bound AND upper_bound) AS unexpected,
       unexpected <= 0.02 * test_values AS holds
FROM fact_measures LEFT JOIN (SELECT * EXCLUDE (sorted) FROM bounds) USING (column_name)
GROUP BY column_name, lower_bound, upper_bound
