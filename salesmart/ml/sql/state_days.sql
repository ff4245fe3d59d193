-- Each customer state's revenue on each day on which it has sales.
-- uses: sale_rows
SELECT customer_state, date, sum(payment_value) AS revenue
FROM sale_rows
WHERE date IS NOT NULL
GROUP BY ALL
