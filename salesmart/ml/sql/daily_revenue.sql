-- uses: sale_rows
SELECT date, count(*) AS sale_count, sum(payment_value) AS revenue
FROM sale_rows
WHERE date IS NOT NULL
GROUP BY date
