-- The figures of a check on the number of rows.
count(*), NULL::BIGINT, count(*) $1
