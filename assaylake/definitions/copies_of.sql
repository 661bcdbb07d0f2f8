-- For each row, the number of rows with its key.
SELECT count(*) OVER (PARTITION BY $1) AS copies
