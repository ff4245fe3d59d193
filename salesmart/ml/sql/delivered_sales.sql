-- uses: sale_rows
SELECT order_id, customer_id, order_purchase_timestamp, payment_value, customer_unique_id
FROM sale_rows
