WITH @archive,
methods AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           coalesce(payment_type, 'unknown') AS payment_type, count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count, sum(payment_value)::DECIMAL(20, 2) AS total_value,
           avg(payment_installments) AS avg_installments
    FROM silver_payments JOIN silver_orders USING (order_id)
    GROUP BY 1, 2
)
SELECT *, total_value::DOUBLE / nullif(sum(total_value) OVER (PARTITION BY order_month), 0)::DOUBLE AS value_share
FROM methods
