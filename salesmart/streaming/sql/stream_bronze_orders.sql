-- uses: bronze_messages
SELECT message_id, texts['order_id'] AS order_id, texts['customer_id'] AS customer_id,
    texts['order_status'] AS order_status,
    times['order_purchase_timestamp'] AS order_purchase_timestamp,
    times['order_approved_at'] AS order_approved_at,
    times['order_delivered_carrier_date'] AS order_delivered_carrier_date,
    times['order_delivered_customer_date'] AS order_delivered_customer_date,
    times['order_estimated_delivery_date'] AS order_estimated_delivery_date
FROM bronze_messages
WHERE topic = 'topic_orders' AND order_purchase_timestamp IS NOT NULL
