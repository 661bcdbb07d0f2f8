WITH @archive, @core_marts, @mart_checks
SELECT * FROM mart_checks
