logged_checks AS (
    SELECT run_ts, asset, unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.results[*]')) AS entry
    FROM (SELECT DISTINCT * FROM gate_runs)
)
