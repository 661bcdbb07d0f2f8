WITH @archive,
months AS (SELECT DISTINCT date_trunc('month', ingestion_ts)::DATE AS run_month FROM raw_order_payments),
candidates AS (
    FROM months JOIN typed_payments ON ingestion_ts < run_month + INTERVAL 1 MONTH
    @last_valid_per{run_month, order_id, payment_sequential}
),
outcomes AS (
    SELECT run_month, count(order_id) AS silver_rows,
           count(*) FILTER (payment_type NOT IN @payment_types) AS bad_type_rows,
           count(*) FILTER (payment_value NOT BETWEEN 0 AND 100000) AS bad_value_rows,
           bad_type_rows + bad_value_rows = 0 AS published, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS total
    FROM months LEFT JOIN candidates USING (run_month)
    GROUP BY run_month
),
visible AS (SELECT * EXCLUDE (total), max(run_month) FILTER (published) OVER (ORDER BY run_month) AS visible_month
            FROM outcomes)
SELECT visible.*, outcomes.total AS visible_total
FROM visible LEFT JOIN outcomes ON outcomes.run_month = visible_month
