WITH daily AS (
    SELECT asset, run_ts::DATE AS run_date, count(*) AS runs, count(*) FILTER (n_critical_failed > 0) AS blocked_runs,
           count(*) FILTER (n_critical_failed <= 0 AND n_warning_failed > 0) AS warned_runs,
           count(*) FILTER (n_critical_failed <= 0 AND n_warning_failed <= 0) AS passed_runs
    FROM (SELECT DISTINCT * FROM gate_runs)
    GROUP BY ALL
)
SELECT *, (SELECT sum(warned_runs + passed_runs) / sum(runs) FROM daily
           WHERE asset = today.asset AND run_date BETWEEN today.run_date - 6 AND today.run_date) AS unblocked_share_7d
FROM daily today
