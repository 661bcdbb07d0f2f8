-- The number of nulls in each column of a table.
(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM $1) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
