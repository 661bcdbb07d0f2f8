-- One row per asset, from its verdicts.
(
    SELECT asset,
           (count(*) FILTER (NOT success AND severity = 'critical'))::INT AS n_critical_failed,
           (count(*) FILTER (NOT success AND severity = 'warning'))::INT AS n_warning_failed,
           CASE WHEN n_critical_failed > 0 THEN 'failed' WHEN n_warning_failed > 0 THEN 'warned'
                ELSE 'passed' END AS status
    FROM $1
    GROUP BY asset
)
