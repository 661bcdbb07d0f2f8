WITH @archive, @categorised_items
SELECT date_trunc('month', review_creation_date)::DATE AS review_month, coalesce(category, 'unknown') AS category,
       count(*) AS review_count, avg(review_score) AS avg_score, avg((review_score <= 2)::INT) AS low_share,
       count(review_comment_message) AS commented
FROM silver_reviews
LEFT JOIN (SELECT DISTINCT order_id, category FROM categorised_items) USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND review_creation_date IS NOT NULL
GROUP BY 1, 2
