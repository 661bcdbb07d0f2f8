-- The dimensions as loaded from CSV snapshots: "raw" for all of them, or "latest".
sent_customers AS @through_csv{$1_customers},
sent_products AS @through_csv{$1_products},
sent_sellers AS @through_csv{$1_sellers},
sent_categories AS @through_csv{$1_categories},
sent_geolocation AS (
    SELECT nullif(COLUMNS('_prefix|_city|_state'), ''), geolocation_lat, geolocation_lng, ingestion_ts
    FROM $1_geolocation
),
@silver_dimensions
