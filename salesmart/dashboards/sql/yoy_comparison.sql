-- uses: line_months
SELECT later.*, earlier.revenue AS prior_year_revenue, earlier.order_count AS prior_year_orders,
    (later.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS growth
FROM line_months AS later
LEFT JOIN line_months AS earlier ON earlier.month_date + INTERVAL 1 YEAR = later.month_date
