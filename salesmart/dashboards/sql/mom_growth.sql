-- uses: line_months
SELECT later.month_date, later.revenue, earlier.revenue AS previous_revenue,
    (later.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS growth
FROM line_months AS later
LEFT JOIN line_months AS earlier ON earlier.month_date + INTERVAL 1 MONTH = later.month_date
