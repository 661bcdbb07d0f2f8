latest_customers AS (FROM raw_customers QUALIFY ingestion_ts = max(ingestion_ts) OVER ()),
latest_products AS (FROM raw_products QUALIFY ingestion_ts = max(ingestion_ts) OVER ()),
latest_sellers AS (FROM raw_sellers QUALIFY ingestion_ts = max(ingestion_ts) OVER ()),
latest_geolocation AS (FROM raw_geolocation QUALIFY ingestion_ts = max(ingestion_ts) OVER ()),
latest_categories AS (FROM raw_categories QUALIFY ingestion_ts = max(ingestion_ts) OVER ())
