-- uses: order_lines
SELECT CAST(row_number() OVER (ORDER BY round(sum(gross), 2) DESC, category) AS INTEGER)
        AS category_rank,
    category, sum(gross) AS revenue, count(*) AS line_count
FROM order_lines
GROUP BY category
QUALIFY category_rank <= 10
