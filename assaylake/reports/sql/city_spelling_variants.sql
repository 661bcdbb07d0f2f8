WITH @archive,
spelt AS (
    SELECT state_code, city, count(*) AS row_count,
           trim(regexp_replace(strip_accents(lower(city)), ' +', ' ', 'g'), ' ') AS plain
    FROM (
        SELECT customer_state AS state_code, customer_city AS city FROM silver_customers
        UNION ALL SELECT seller_state, seller_city FROM silver_sellers
    )
    WHERE state_code IS NOT NULL AND city IS NOT NULL
    GROUP BY state_code, city
)
SELECT state_code, city, row_count,
       first_value(city) OVER (PARTITION BY state_code, plain ORDER BY row_count DESC, city) AS preferred_city,
       count(*) OVER (PARTITION BY state_code, plain) AS spellings
FROM spelt
