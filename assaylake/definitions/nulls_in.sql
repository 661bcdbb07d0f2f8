-- The number of rows in which a column is null, and of all rows.
count(*) - count($1), count(*)
