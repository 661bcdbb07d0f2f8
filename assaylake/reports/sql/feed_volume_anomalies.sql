WITH @archive, @all_events,
loads AS (SELECT feed, ingestion_ts::DATE AS load_date, count(*) AS loaded FROM all_events GROUP BY ALL),
calendar AS (
    SELECT feed, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads
    GROUP BY feed
),
compared AS (
    SELECT feed, load_date, coalesce(loaded, 0) AS row_count,
           CASE WHEN count(*) OVER recent = 28 THEN median(row_count::DOUBLE) OVER recent END AS baseline
    FROM calendar LEFT JOIN loads USING (feed, load_date)
    WINDOW recent AS (PARTITION BY feed ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'unknown' WHEN row_count = 0 THEN 'silent'
               WHEN 2 * row_count < baseline THEN 'low' WHEN row_count > 2 * baseline THEN 'high'
               ELSE 'normal' END AS verdict
FROM compared
