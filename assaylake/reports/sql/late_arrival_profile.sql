WITH @archive,
timed AS (
    SELECT 'orders' AS feed, ingestion_ts,
           greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                    order_delivered_customer_date) AS event_time
    FROM typed_orders WHERE reason IS NULL
    UNION ALL SELECT 'order_reviews', ingestion_ts, review_creation_date FROM typed_reviews WHERE reason IS NULL
),
placed AS (
    SELECT *, max(event_time) OVER (
                  PARTITION BY feed ORDER BY epoch_us(ingestion_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS frontier
    FROM timed
    WHERE event_time <= ingestion_ts
),
delays AS (SELECT feed, unnest([1, 24, 72, 168, 720]) AS delay_hours
           FROM unnest(['orders', 'order_reviews']) AS f(feed))
SELECT feed, delay_hours, count(event_time) AS row_count,
       count(*) FILTER (event_time < frontier - to_hours(delay_hours)) AS late_rows,
       late_rows / nullif(row_count, 0) AS late_share
FROM delays LEFT JOIN placed USING (feed)
GROUP BY feed, delay_hours
