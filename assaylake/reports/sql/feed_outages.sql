WITH @archive, @all_events,
loads AS (
    SELECT feed, lag(ingestion_ts) OVER (PARTITION BY feed ORDER BY ingestion_ts) AS silent_from,
           ingestion_ts AS resumed_at, count(*) AS catch_up_rows
    FROM all_events
    GROUP BY feed, ingestion_ts
)
SELECT feed, silent_from, resumed_at, date_diff('microsecond', silent_from, resumed_at) / 3600e6 AS silent_hours,
       catch_up_rows
FROM loads
WHERE resumed_at > silent_from + INTERVAL 24 HOUR
