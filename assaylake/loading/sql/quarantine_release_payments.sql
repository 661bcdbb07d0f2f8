WITH respelt AS (
    SELECT *,
           CASE WHEN regexp_full_match(payment_value, '[^,]*,[^,.]*')
                THEN replace(replace(payment_value, '.', ''), ',', '.') ELSE payment_value END AS amount,
           row_number() OVER (
               ORDER BY ingestion_ts, source_file, order_id NULLS FIRST, payment_sequential NULLS FIRST,
                        payment_type NULLS FIRST, payment_installments NULLS FIRST, payment_value NULLS FIRST
           ) AS arrival
    FROM raw_order_payments
),
retyped AS (
    SELECT order_id, @int{r.payment_sequential} AS payment_sequential, @money{amount} AS payment_value,
           @money{r.payment_value} AS value_before, ingestion_ts, arrival
    FROM respelt r
),
current_payments AS (
    FROM retyped
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY arrival DESC) = 1
)
SELECT order_id, payment_sequential, r.payment_value, r.ingestion_ts,
       CASE WHEN order_id IS NULL OR payment_sequential IS NULL OR r.payment_value IS NULL THEN 'held'
            WHEN r.arrival = c.arrival THEN 'applied'
            ELSE 'superseded' END AS outcome,
       c.payment_value AS silver_value
FROM retyped r LEFT JOIN current_payments c USING (order_id, payment_sequential)
WHERE order_id IS NULL OR payment_sequential IS NULL OR r.value_before IS NULL
