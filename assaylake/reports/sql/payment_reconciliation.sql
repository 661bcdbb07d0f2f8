WITH @archive,
bills AS (SELECT order_id, sum(price + coalesce(freight_value, 0))::DECIMAL(22, 2) AS billed FROM silver_items
          GROUP BY ALL),
receipts AS (SELECT order_id, sum(payment_value)::DECIMAL(22, 2) AS paid FROM silver_payments GROUP BY ALL)
SELECT order_id, order_status, billed, paid, (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(22, 2) AS difference,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (FROM bills FULL JOIN receipts USING (order_id))
LEFT JOIN silver_orders USING (order_id)
WHERE billed IS DISTINCT FROM paid
