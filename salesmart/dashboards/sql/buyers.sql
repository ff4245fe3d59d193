-- The person and the state behind each customer id.
SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(customer_state) AS state
FROM customers
GROUP BY customer_id
