WITH @logged_checks
SELECT run_ts, asset, entry ->> '$.expectation_config.meta.id' AS check_id,
       entry ->> '$.expectation_config.type' AS check_type,
       if((entry ->> '$.expectation_config.meta.severity') = 'critical', 'critical', 'warning') AS severity,
       coalesce(
           nullif(entry ->> '$.expectation_config.kwargs.column', ''),
           nullif(array_to_string(entry ->> '$.expectation_config.kwargs.column_list[*]', ','), ''),
           '(table-level)'
       ) AS column_name,
       coalesce(
           nullif(entry ->> '$.result.observed_value', '0'), nullif(entry ->> '$.result.unexpected_count', '0'),
           nullif(entry ->> '$.result.element_count', '0'), nullif(entry ->> '$.result.exception_info', '')
       ) AS diagnostic
FROM logged_checks
WHERE (entry ->> '$.success') = 'false'
