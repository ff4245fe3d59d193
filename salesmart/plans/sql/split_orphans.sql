WITH pointers(child_table, order_id, child_key, column_name, missing_id) AS (
    SELECT 'shop_orders', order_id, CAST(NULL AS VARCHAR), 'customer_id', customer_id
    FROM shop_orders
    UNION ALL SELECT 'order_items', order_id, order_item_id, 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', order_id, order_item_id, 'product_id', product_id
    FROM order_items
    UNION ALL SELECT 'order_items', order_id, order_item_id, 'seller_id', seller_id FROM order_items
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential, 'order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id, review_id, 'order_id', order_id FROM order_reviews
),
parents(column_name, missing_id) AS (
    SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'product_id', product_id FROM products
    UNION ALL SELECT 'seller_id', seller_id FROM sellers
)
SELECT * FROM pointers ANTI JOIN parents USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
