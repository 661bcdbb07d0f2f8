-- typed_*: every row with its quarantine reason and its place in arrival order. silver_*: each key's last valid row.
typed_orders AS (
    SELECT *,
           date_diff('day', order_purchase_timestamp::DATE,
                     order_delivered_customer_date::DATE)::INT AS days_to_delivery,
           CASE WHEN order_id IS NULL THEN 'order_id_null'
                WHEN customer_id IS NULL THEN 'customer_id_null'
                WHEN order_status IS NULL THEN 'order_status_null'
                WHEN order_purchase_timestamp IS NULL THEN 'purchase_ts_unparseable' END AS reason
    FROM (
        SELECT order_id, customer_id, lower(r.order_status) AS order_status,
               @timestamp{r.order_purchase_timestamp} AS order_purchase_timestamp,
               @timestamp{r.order_approved_at} AS order_approved_at,
               @timestamp{r.order_delivered_carrier_date} AS order_delivered_carrier_date,
               @timestamp{r.order_delivered_customer_date} AS order_delivered_customer_date,
               @timestamp{r.order_estimated_delivery_date} AS order_estimated_delivery_date,
               ingestion_ts, source_file,
               row_number() OVER (
                   ORDER BY ingestion_ts, source_file, r.order_id NULLS FIRST, r.customer_id NULLS FIRST,
                            r.order_status NULLS FIRST, r.order_purchase_timestamp NULLS FIRST,
                            r.order_approved_at NULLS FIRST, r.order_delivered_carrier_date NULLS FIRST,
                            r.order_delivered_customer_date NULLS FIRST, r.order_estimated_delivery_date NULLS FIRST
               ) AS arrival
        FROM sent_orders r
    )
),
typed_items AS (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'order_id_null'
                WHEN order_item_id IS NULL THEN 'order_item_id_null'
                WHEN product_id IS NULL THEN 'product_id_null'
                WHEN price IS NULL THEN 'price_unparseable' END AS reason
    FROM (
        SELECT order_id, @int{r.order_item_id} AS order_item_id, product_id, seller_id,
               @timestamp{r.shipping_limit_date} AS shipping_limit_date,
               @money{r.price} AS price, @money{r.freight_value} AS freight_value,
               ingestion_ts, source_file,
               row_number() OVER (
                   ORDER BY ingestion_ts, source_file, r.order_id NULLS FIRST, r.order_item_id NULLS FIRST,
                            r.product_id NULLS FIRST, r.seller_id NULLS FIRST, r.shipping_limit_date NULLS FIRST,
                            r.price NULLS FIRST, r.freight_value NULLS FIRST
               ) AS arrival
        FROM sent_items r
    )
),
typed_payments AS (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'order_id_null'
                WHEN payment_sequential IS NULL THEN 'payment_sequential_null'
                WHEN payment_value IS NULL THEN 'payment_value_unparseable' END AS reason
    FROM (
        SELECT order_id, @int{r.payment_sequential} AS payment_sequential, lower(r.payment_type) AS payment_type,
               @int{r.payment_installments} AS payment_installments, @money{r.payment_value} AS payment_value,
               ingestion_ts, source_file,
               row_number() OVER (
                   ORDER BY ingestion_ts, source_file, r.order_id NULLS FIRST, r.payment_sequential NULLS FIRST,
                            r.payment_type NULLS FIRST, r.payment_installments NULLS FIRST, r.payment_value NULLS FIRST
               ) AS arrival
        FROM sent_payments r
    )
),
typed_reviews AS (
    SELECT *,
           CASE WHEN review_id IS NULL THEN 'review_id_null'
                WHEN order_id IS NULL THEN 'order_id_null'
                WHEN review_score IS NULL THEN 'review_score_unparseable' END AS reason
    FROM (
        SELECT review_id, order_id, @int{r.review_score} AS review_score, review_comment_title, review_comment_message,
               @timestamp{r.review_creation_date} AS review_creation_date,
               @timestamp{r.review_answer_timestamp} AS review_answer_timestamp,
               ingestion_ts, source_file,
               row_number() OVER (
                   ORDER BY ingestion_ts, source_file, r.review_id NULLS FIRST, r.order_id NULLS FIRST,
                            r.review_score NULLS FIRST, r.review_comment_title NULLS FIRST,
                            r.review_comment_message NULLS FIRST, r.review_creation_date NULLS FIRST,
                            r.review_answer_timestamp NULLS FIRST
               ) AS arrival
        FROM sent_reviews r
    )
),
silver_orders AS (FROM typed_orders @last_valid_per{order_id}),
silver_items AS (FROM typed_items @last_valid_per{order_id, order_item_id}),
silver_payments AS (FROM typed_payments @last_valid_per{order_id, payment_sequential}),
silver_reviews AS (FROM typed_reviews @last_valid_per{review_id})
