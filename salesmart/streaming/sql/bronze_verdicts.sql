-- Each order message with its bronze table and whether it is written there.
-- uses: stream_bronze_orders, stream_bronze_items, stream_bronze_payments, stream_bronze_reviews
SELECT *, replace(topic, 'topic_', 'bronze_') AS table_name,
    message_id IN (
        SELECT message_id FROM stream_bronze_orders
        UNION ALL SELECT message_id FROM stream_bronze_items
        UNION ALL SELECT message_id FROM stream_bronze_payments
        UNION ALL SELECT message_id FROM stream_bronze_reviews
    ) AS is_written
FROM order_messages
WHERE topic IN ('topic_orders', 'topic_order_items', 'topic_order_payments', 'topic_order_reviews')
