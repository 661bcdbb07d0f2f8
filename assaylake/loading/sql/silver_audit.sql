WITH @archive,
compared AS (
    SELECT order_id, count(s.order_id) AS stored_rows, max(e.ingestion_ts) AS expected_ingestion_ts,
           concat_ws(',',
               max('customer_id') FILTER (s.customer_id IS DISTINCT FROM e.customer_id),
               max('order_status') FILTER (s.order_status IS DISTINCT FROM e.order_status),
               max('order_purchase_timestamp')
                   FILTER (s.order_purchase_timestamp IS DISTINCT FROM e.order_purchase_timestamp),
               max('order_approved_at') FILTER (s.order_approved_at IS DISTINCT FROM e.order_approved_at),
               max('order_delivered_carrier_date')
                   FILTER (s.order_delivered_carrier_date IS DISTINCT FROM e.order_delivered_carrier_date),
               max('order_delivered_customer_date')
                   FILTER (s.order_delivered_customer_date IS DISTINCT FROM e.order_delivered_customer_date),
               max('order_estimated_delivery_date')
                   FILTER (s.order_estimated_delivery_date IS DISTINCT FROM e.order_estimated_delivery_date),
               max('days_to_delivery') FILTER (s.days_to_delivery IS DISTINCT FROM e.days_to_delivery)
           ) AS differing
    FROM silver_orders e FULL JOIN stored_silver_orders s USING (order_id)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN stored_rows = 0 THEN 'missing'
            WHEN expected_ingestion_ts IS NULL THEN 'surplus'
            WHEN stored_rows > 1 THEN 'duplicated'
            WHEN differing <> '' THEN 'stale' END AS finding,
       stored_rows,
       CASE WHEN finding IN ('duplicated', 'stale') THEN differing END AS differing_columns,
       expected_ingestion_ts
FROM compared
WHERE finding IS NOT NULL
