-- uses: order_lines
SELECT customer_state, sum(gross) AS revenue, count(DISTINCT order_id) AS order_count,
    sum(gross) / nullif(sum(sum(gross)) OVER (), 0) AS revenue_share
FROM order_lines
GROUP BY customer_state
