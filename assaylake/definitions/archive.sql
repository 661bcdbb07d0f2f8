-- Typed and silver views of all archived rows.
@events{true},
sent_customers AS (FROM raw_customers),
sent_products AS (FROM raw_products),
sent_sellers AS (FROM raw_sellers),
sent_geolocation AS (FROM raw_geolocation),
sent_categories AS (FROM raw_categories),
@silver_facts,
@silver_dimensions
