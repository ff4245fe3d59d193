-- uses: sale_rows
SELECT customer_state, month_date, strftime(month_date, '%Y-%m') AS month_label,
    count(*) AS sale_count, sum(payment_value) AS revenue
FROM sale_rows
WHERE month_date IS NOT NULL
GROUP BY ALL
