WITH @archive, @customer_history
SELECT order_id, o.customer_id, past.version_no, past.customer_zip_code_prefix AS zip_at_purchase,
       past.customer_state AS state_at_purchase, latest.customer_state AS current_state,
       CASE WHEN past.version_no IS NOT NULL
            THEN past.customer_zip_code_prefix IS DISTINCT FROM latest.customer_zip_code_prefix END AS moved_since
FROM silver_orders o
LEFT JOIN customer_history latest ON latest.customer_id = o.customer_id AND latest.is_current
LEFT JOIN customer_history past ON past.customer_id = o.customer_id
WHERE past.version_no IS NULL OR past.version_no = 1 OR past.valid_from <= order_purchase_timestamp
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY past.version_no DESC) = 1
