order_figures AS (
    SELECT 'order_id_unique', 'critical', 1, @rows_meet{copies = 1} FROM (@copies_of{order_id} FROM silver_orders)
    UNION ALL SELECT 'order_status_in_set', 'critical', 1, @rows_meet{order_status IN @statuses} FROM silver_orders
    UNION ALL SELECT 'row_count_plausible', 'critical', 1, @row_count{BETWEEN 1 AND 10000000} FROM silver_orders
    UNION ALL SELECT 'days_to_delivery_plausible', 'warning', 0.99,
                     @rows_meet{days_to_delivery BETWEEN 0 AND 90} FROM silver_orders
    UNION ALL SELECT 'delivery_after_purchase', 'warning', 1,
                     @rows_meet{order_delivered_customer_date >= order_purchase_timestamp} FROM silver_orders
    UNION ALL SELECT 'approval_after_purchase', 'warning', 1,
                     @rows_meet{order_approved_at >= order_purchase_timestamp} FROM silver_orders
),
item_figures AS (
    SELECT 'compound_pk_unique', 'critical', 1,
           @rows_meet{copies = 1} FROM (@copies_of{order_id, order_item_id} FROM silver_items)
    UNION ALL SELECT 'price_plausible', 'critical', 1, @rows_meet{price BETWEEN 0 AND 100000} FROM silver_items
    UNION ALL SELECT 'seller_id_not_null', 'critical', 1, @rows_meet{seller_id IS NOT NULL} FROM silver_items
    UNION ALL SELECT 'order_item_id_plausible', 'warning', 1, @rows_meet{order_item_id BETWEEN 1 AND 100}
              FROM silver_items
    UNION ALL SELECT 'freight_plausible', 'warning', 0.999, @rows_meet{freight_value BETWEEN 0 AND 10000}
              FROM silver_items
    UNION ALL SELECT 'shipping_limit_present', 'warning', 0.99,
                     @rows_meet{shipping_limit_date IS NOT NULL} FROM silver_items
),
payment_figures AS (
    SELECT 'compound_pk_unique', 'critical', 1,
           @rows_meet{copies = 1} FROM (@copies_of{order_id, payment_sequential} FROM silver_payments)
    UNION ALL SELECT 'payment_type_in_set', 'critical', 1, @rows_meet{payment_type IN @payment_types}
              FROM silver_payments
    UNION ALL SELECT 'payment_value_plausible', 'critical', 1,
                     @rows_meet{payment_value BETWEEN 0 AND 100000} FROM silver_payments
    UNION ALL SELECT 'installments_plausible', 'warning', 0.999,
                     @rows_meet{payment_installments BETWEEN 0 AND 24} FROM silver_payments
),
review_figures AS (
    SELECT 'review_id_unique', 'critical', 1, @rows_meet{copies = 1} FROM (@copies_of{review_id} FROM silver_reviews)
    UNION ALL SELECT 'review_score_in_range', 'critical', 1, @rows_meet{review_score BETWEEN 1 AND 5}
              FROM silver_reviews
    UNION ALL SELECT 'answer_after_creation', 'warning', 1,
                     @rows_meet{review_answer_timestamp >= review_creation_date} FROM silver_reviews
),
fact_figures AS (
    SELECT 'silver.fact_orders', * FROM order_figures
    UNION ALL SELECT 'silver.fact_order_items', * FROM item_figures
    UNION ALL SELECT 'silver.fact_order_payments', * FROM payment_figures
    UNION ALL SELECT 'silver.fact_order_reviews', * FROM review_figures
),
fact_checks AS @verdicts{fact_figures}
