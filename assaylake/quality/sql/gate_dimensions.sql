WITH @archive, @dimension_checks
SELECT * FROM dimension_checks
