WITH @archive, @categorised_items,
sales AS (
    SELECT category, product_id, count(*) AS item_count, sum(price)::DECIMAL(20, 2) AS revenue
    FROM categorised_items
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS product_rank,
       product_id, item_count, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0)::DOUBLE AS revenue_share
FROM sales
QUALIFY product_rank <= 10
