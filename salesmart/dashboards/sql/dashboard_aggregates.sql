-- uses: order_lines
SELECT month_date, customer_state, category, count(*) AS line_count, sum(gross) AS revenue,
    count(DISTINCT order_id) AS order_count
FROM order_lines
WHERE month_date IS NOT NULL
GROUP BY CUBE (month_date, customer_state, category)
HAVING count(*) > 0
