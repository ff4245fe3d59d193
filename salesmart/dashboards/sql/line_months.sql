-- Revenue and orders of each purchase month that has lines.
-- uses: order_lines
SELECT month_date, sum(gross) AS revenue, count(DISTINCT order_id) AS order_count
FROM order_lines
WHERE month_date IS NOT NULL
GROUP BY month_date
