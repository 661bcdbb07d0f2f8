WITH @archive, @all_events,
valid AS (FROM all_events WHERE reason IS NULL),
traced AS (
    SELECT *,
           (SELECT min(ingestion_ts) FROM valid
            WHERE feed = bad.feed AND key = bad.key AND ingestion_ts >= bad.ingestion_ts) AS healed_at,
           EXISTS (FROM valid WHERE feed = bad.feed AND key = bad.key) AS ever_valid
    FROM all_events bad
    WHERE reason IS NOT NULL
)
SELECT feed, reason,
       CASE WHEN key IS NULL THEN 'keyless' WHEN healed_at IS NOT NULL THEN 'healed'
            WHEN ever_valid THEN 'stale' ELSE 'lost' END AS outcome,
       count(*) AS row_count, avg((epoch_us(healed_at) - epoch_us(ingestion_ts)) / 3.6e9) AS avg_hours_to_heal
FROM traced
GROUP BY 1, 2, 3
