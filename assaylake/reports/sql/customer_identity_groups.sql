WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person FROM raw_customers WHERE customer_id IS NOT NULL
),
reached(customer_id, person) AS (
    FROM links
    UNION
    SELECT reached.customer_id, onward.person
    FROM reached
    JOIN links shared ON shared.person = reached.person
    JOIN links onward ON onward.customer_id = shared.customer_id
)
SELECT reached.customer_id, coalesce(min(member.customer_id), reached.customer_id) AS group_id,
       greatest(count(DISTINCT member.customer_id), 1) AS group_accounts,
       count(DISTINCT reached.person) AS group_persons
FROM reached LEFT JOIN links member ON member.person = reached.person
GROUP BY reached.customer_id
