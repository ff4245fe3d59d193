-- uses: order_lines, order_summary
SELECT coalesce(sum(gross), 0) AS revenue, count(*) AS order_count, avg(gross) AS avg_order_value,
    avg(review_score) FILTER (WHERE review_score > 0) AS avg_review_score
FROM (SELECT order_id, sum(gross) AS gross FROM order_lines GROUP BY order_id)
JOIN order_summary USING (order_id)
