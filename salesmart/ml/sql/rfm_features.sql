-- uses: sale_rows
SELECT customer_unique_id,
    CAST(1 + ((SELECT epoch_us(max(order_purchase_timestamp)) FROM sale_rows)
        - epoch_us(max(order_purchase_timestamp))) // 86400000000 AS INTEGER) AS recency,
    CAST(count(DISTINCT order_id) AS INTEGER) AS frequency, sum(payment_value) AS monetary,
    sum(payment_value) / count(DISTINCT order_id) AS avg_order_value
FROM sale_rows
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING count(date) > 0
