-- Each delivered order row that has payments, with their total, its buyer, day and month.
-- uses: buyers
SELECT order_id, customer_id, order_purchase_timestamp, payment_value, customer_unique_id,
    coalesce(state, 'Unknown') AS customer_state, CAST(order_purchase_timestamp AS DATE) AS date,
    CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_date
FROM shop_orders
JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS payment_value FROM order_payments GROUP BY 1
) USING (order_id)
LEFT JOIN buyers USING (customer_id)
WHERE order_status = 'delivered'
