-- Counts over rows with a foreign `key` and whether it is `known`.
count(*) AS child_rows, count(*) - count(key) AS null_rows,
count(key) FILTER (NOT known) AS orphan_rows, count(DISTINCT key) FILTER (NOT known) AS orphan_keys
