-- uses: valid_messages
SELECT order_id, texts['customer_id'] AS customer_id, texts['order_status'] AS order_status,
    times['order_purchase_timestamp'] AS order_purchase_timestamp,
    times['order_approved_at'] AS order_approved_at,
    times['order_delivered_carrier_date'] AS order_delivered_carrier_date,
    times['order_delivered_customer_date'] AS order_delivered_customer_date,
    times['order_estimated_delivery_date'] AS order_estimated_delivery_date, message_id
FROM valid_messages
WHERE topic = 'topic_orders'
    AND (texts['customer_id'] IS NULL
        OR texts['customer_id'] IN (SELECT customer_id FROM customers))
QUALIFY arrival = min(arrival) OVER (PARTITION BY order_id)
