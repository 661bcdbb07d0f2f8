WITH @archive,
sales AS (
    SELECT seller_id, coalesce(any_value(seller_state), 'unknown') AS seller_state, count(*) AS item_count,
           count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(20, 2) AS revenue,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_handover_items
    FROM silver_items
    LEFT JOIN silver_orders USING (order_id)
    LEFT JOIN silver_sellers USING (seller_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
),
ratings AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM silver_items) JOIN silver_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
)
SELECT sales.*, coalesce(reviews, 0) AS review_count, avg_score,
       (rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC))::INT AS state_rank
FROM sales LEFT JOIN ratings USING (seller_id)
