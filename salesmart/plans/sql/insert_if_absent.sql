-- uses: csv_rows
SELECT *, 'stored' AS origin FROM products
UNION ALL
SELECT texts[1], texts[2], integers[3], integers[4], integers[5],
    numbers[6], numbers[7], numbers[8], numbers[9], 'inserted'
FROM csv_rows
WHERE dataset = 'products' AND length(texts[1]) <= 32 AND coalesce(length(texts[2]), 0) <= 60
    AND texts[1] NOT IN (SELECT product_id FROM products)
QUALIFY record_id = min(record_id) OVER (PARTITION BY texts[1])
