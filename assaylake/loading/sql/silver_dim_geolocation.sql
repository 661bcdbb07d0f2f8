WITH @archive
SELECT * EXCLUDE (reason, arrival) FROM silver_geolocation
