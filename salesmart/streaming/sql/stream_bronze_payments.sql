-- uses: bronze_messages
SELECT message_id, texts['order_id'] AS order_id,
    integers['payment_sequential'] AS payment_sequential, texts['payment_type'] AS payment_type,
    integers['payment_installments'] AS payment_installments,
    numbers['payment_value'] AS payment_value
FROM bronze_messages
WHERE topic = 'topic_order_payments'
