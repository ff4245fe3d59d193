-- uses: line_months
SELECT CAST(year(month_date) AS INTEGER) AS year, CAST(month(month_date) AS INTEGER) AS month,
    revenue, order_count, revenue / order_count AS avg_order_value
FROM line_months
