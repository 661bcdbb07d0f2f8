WITH @archive
SELECT if(reason IS NULL, 'silver', 'quarantine') AS destination,
       order_id, payment_sequential, payment_type, payment_installments, payment_value, reason AS quarantine_reason
FROM (FROM silver_payments UNION ALL FROM typed_payments WHERE reason IS NOT NULL)
