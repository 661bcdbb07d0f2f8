-- Rows, nulls, distinct values and characters per source column of a table that has been through CSV.
(
    SELECT column_name, unnest(figures)
    FROM (
        UNPIVOT (
            SELECT struct_pack(
                row_count := count(*),
                null_count := count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')),
                distinct_count := count(DISTINCT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*))),
                char_count := coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0)::BIGINT
            )
            FROM (SELECT * EXCLUDE (ingestion_ts, source_file) FROM $1)
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    )
)
