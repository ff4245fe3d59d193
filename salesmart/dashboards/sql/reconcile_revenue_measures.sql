-- uses: order_lines, order_summary
SELECT month_date, count(*) AS order_count, sum(prices) AS price_revenue,
    sum(gross) AS gross_revenue, sum(payment_value_total) AS payment_revenue,
    sum(payment_value_total * lines) AS payment_per_line,
    count(*) FILTER (WHERE abs(payment_value_total - gross) > 0.005) AS mismatched_orders
FROM (
    SELECT month_date, order_id, count(*) AS lines, sum(coalesce(price, 0)) AS prices,
        sum(gross) AS gross
    FROM order_lines WHERE month_date IS NOT NULL GROUP BY ALL
)
JOIN order_summary USING (order_id)
GROUP BY month_date
