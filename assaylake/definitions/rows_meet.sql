-- The figures of a check on rows. A row for which the condition is null is not evaluated.
count($1), count(*) FILTER (NOT ($1)), NULL::BOOLEAN
