WITH @latest_snapshots
SELECT * REPLACE (if(column_name IN ('geolocation_lat', 'geolocation_lng'), NULL, char_count) AS char_count)
FROM (
    SELECT 'customer' AS dimension, * FROM @column_summary{latest_customers}
    UNION ALL SELECT 'product', * FROM @column_summary{latest_products}
    UNION ALL SELECT 'seller', * FROM @column_summary{latest_sellers}
    UNION ALL SELECT 'geolocation', * FROM @column_summary{latest_geolocation}
    UNION ALL SELECT 'category', * FROM @column_summary{latest_categories}
)
