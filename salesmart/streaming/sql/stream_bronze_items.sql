-- uses: bronze_messages
SELECT message_id, texts['order_id'] AS order_id, integers['order_item_id'] AS order_item_id,
    texts['product_id'] AS product_id, texts['seller_id'] AS seller_id,
    times['shipping_limit_date'] AS shipping_limit_date, numbers['price'] AS price,
    numbers['freight_value'] AS freight_value
FROM bronze_messages
WHERE topic = 'topic_order_items' AND shipping_limit_date IS NOT NULL
