-- A quarantine reason, and the number of rows that have it.
'$1', count(*) FILTER (reason = '$1')
