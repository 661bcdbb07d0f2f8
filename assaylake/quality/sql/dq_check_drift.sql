WITH @logged_checks,
measured AS (
    SELECT asset, entry ->> '$.expectation_config.meta.id' AS check_id, date_trunc('week', run_ts)::DATE AS week_start,
           entry ->> '$.success' AS success, (entry ->> '$.result.unexpected_count')::BIGINT AS unexpected,
           (entry ->> '$.result.element_count')::BIGINT AS elements
    FROM logged_checks
),
weekly AS (
    SELECT asset, check_id, week_start, count(*) AS measurements, count(*) FILTER (success = 'false') AS failed,
           sum(unexpected) AS unexpected, sum(elements) AS elements
    FROM measured
    WHERE check_id IS NOT NULL AND unexpected IS NOT NULL AND elements > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (unexpected, elements), unexpected / elements AS unexpected_share,
       (SELECT sum(unexpected) / sum(elements) FROM weekly
        WHERE asset = this.asset AND check_id = this.check_id
          AND week_start BETWEEN this.week_start - 28 AND this.week_start - 7) AS baseline_share
FROM weekly this
