-- Each valid message with its outcome, its first missing parent and the log time of its order.
-- uses: valid_messages, stream_insert_if_absent
WITH stored_orders AS (
    SELECT order_id, logged_at AS order_logged_at
    FROM stream_insert_if_absent JOIN order_messages USING (message_id)
),
judged AS (
    SELECT *,
        concat(texts['review_id'], CAST(texts['order_item_id'] AS INTEGER),
            CAST(texts['payment_sequential'] AS INTEGER)) AS child_key,
        CASE
            WHEN texts['customer_id'] IS NOT NULL
                AND texts['customer_id'] NOT IN (SELECT customer_id FROM customers) THEN 'customer'
            WHEN topic <> 'topic_orders'
                AND coalesce(order_logged_at > logged_at + INTERVAL 18 SECOND, true) THEN 'order'
            WHEN texts['product_id'] IS NOT NULL
                AND texts['product_id'] NOT IN (SELECT product_id FROM products) THEN 'product'
            WHEN texts['seller_id'] IS NOT NULL
                AND texts['seller_id'] NOT IN (SELECT seller_id FROM sellers) THEN 'seller'
        END AS missing_parent
    FROM valid_messages LEFT JOIN stored_orders USING (order_id)
)
SELECT *, CASE
    WHEN arrival > min(arrival) FILTER (WHERE missing_parent IS NULL)
        OVER (PARTITION BY topic, order_id, child_key) THEN 'duplicate'
    WHEN missing_parent IS NOT NULL THEN 'dead'
    ELSE 'stored'
END AS outcome
FROM judged
