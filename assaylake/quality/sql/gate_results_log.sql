WITH both_runs AS (
    SELECT 1 AS run_no, * FROM (WITH @events{ingestion_ts < '2024-07-01'}, @silver_facts, @fact_checks FROM fact_checks)
    UNION ALL SELECT 2, * FROM (WITH @events{true}, @silver_facts, @fact_checks FROM fact_checks)
)
SELECT run_no, asset, bool_and(success) AS overall_success,
       (count(*) FILTER (NOT success AND severity = 'critical'))::INT AS n_critical_failed,
       (count(*) FILTER (NOT success AND severity = 'warning'))::INT AS n_warning_failed,
       n_critical_failed > 0 AS blocks, replace(asset, '.', '_') || '_suite' AS suite_name,
       coalesce(string_agg(check_id, ',' ORDER BY check_id) FILTER (NOT success), '') AS failed_checks
FROM both_runs
GROUP BY run_no, asset
