WITH @archive, @customer_history
SELECT * FROM customer_history
