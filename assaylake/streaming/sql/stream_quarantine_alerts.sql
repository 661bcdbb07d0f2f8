WITH @archive, @all_events,
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ingestion_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM all_events
)
SELECT feed, window_start, count(*) AS row_count, count(reason) AS rejected_rows,
       rejected_rows / row_count AS rejected_share, rejected_rows >= 3 AND rejected_rows > 0.05 * row_count AS alert
FROM windowed
GROUP BY feed, window_start
