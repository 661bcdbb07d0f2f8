WITH runs AS (SELECT asset, run_ts, max(n_critical_failed) > 0 AS blocked FROM gate_runs GROUP BY ALL),
spells AS (
    SELECT *, count(*) FILTER (NOT blocked) OVER timeline AS spell, lead(run_ts) OVER timeline AS next_run
    FROM runs
    WINDOW timeline AS (PARTITION BY asset ORDER BY run_ts)
)
SELECT asset, min(run_ts) AS started_at, max(run_ts) AS last_blocked_at, count(*) AS blocked_runs,
       last(next_run ORDER BY run_ts) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 6e7 AS minutes_to_recover
FROM spells
WHERE blocked
GROUP BY asset, spell
