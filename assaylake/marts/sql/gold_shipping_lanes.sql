WITH @archive,
places AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM silver_geolocation
    WHERE geolocation_lat BETWEEN -34 AND 5 AND geolocation_lng BETWEEN -75 AND -33
),
shipments AS (
    SELECT coalesce(seller_state, 'unknown') AS seller_state, coalesce(customer_state, 'unknown') AS customer_state,
           freight_value, days_to_delivery,
           2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2)) AS km
    FROM silver_items
    JOIN silver_orders USING (order_id)
    JOIN silver_customers USING (customer_id)
    JOIN silver_sellers USING (seller_id)
    LEFT JOIN places a ON a.zip = seller_zip_code_prefix
    LEFT JOIN places b ON b.zip = customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS item_count, count(km) AS located_items, avg(km) AS avg_km,
       avg(freight_value) AS avg_freight, avg(days_to_delivery) AS avg_days_to_delivery
FROM shipments
GROUP BY ALL
