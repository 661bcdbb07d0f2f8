WITH @archive,
versions AS (
    SELECT order_purchase_timestamp::DATE AS order_date, order_status,
           (ingestion_ts + INTERVAL 16 HOUR)::DATE AS first_run,
           lead(first_run, 1, DATE 'infinity') OVER (PARTITION BY order_id ORDER BY arrival) AS replaced_in
    FROM typed_orders
    WHERE reason IS NULL
),
editions AS (
    SELECT DISTINCT order_date, order_status, unnest([first_run, replaced_in]) AS run_date FROM versions
)
SELECT run_date, order_date, order_status,
       count(*) FILTER (first_run < run_date AND replaced_in >= run_date) AS old_count,
       count(*) FILTER (first_run <= run_date AND replaced_in > run_date) AS new_count
FROM editions JOIN versions USING (order_date, order_status)
WHERE isfinite(run_date)
GROUP BY ALL
HAVING old_count <> new_count
