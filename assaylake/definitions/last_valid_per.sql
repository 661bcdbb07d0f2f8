WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY $1 ORDER BY arrival DESC) = 1
