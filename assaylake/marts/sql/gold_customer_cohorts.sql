WITH @archive,
purchases AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS bought_in,
           min(bought_in) OVER (PARTITION BY person) AS cohort_month
    FROM silver_orders JOIN silver_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, bought_in)::INT AS months_since,
       count(DISTINCT person) AS active_persons, count(*) AS order_count, cohort_size,
       active_persons / cohort_size AS retention
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
