WITH @archive
SELECT o.order_id, order_purchase_timestamp::DATE AS order_date, order_status, days_to_delivery,
       customer_unique_id, customer_state, items.*, payments.*,
       (SELECT payment_type FROM silver_payments WHERE order_id = o.order_id
        ORDER BY payment_value DESC, payment_sequential LIMIT 1) AS main_payment_type,
       (SELECT review_score FROM silver_reviews WHERE order_id = o.order_id
        ORDER BY review_creation_date DESC NULLS LAST, review_id DESC LIMIT 1) AS review_score
FROM silver_orders o
LEFT JOIN silver_customers USING (customer_id),
LATERAL (
    SELECT count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS item_total,
           coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight_total
    FROM silver_items WHERE order_id = o.order_id
) items,
LATERAL (
    SELECT count(*) AS payment_count, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_total
    FROM silver_payments WHERE order_id = o.order_id
) payments
