SELECT *, position // 100 AS batch_no,
    max(order_purchase_timestamp) OVER (PARTITION BY position // 100) AS batch_mark
FROM (
    SELECT row_number() OVER (ORDER BY order_purchase_timestamp NULLS LAST, order_id) - 1
        AS position,
        order_id, order_purchase_timestamp
    FROM shop_orders
)
