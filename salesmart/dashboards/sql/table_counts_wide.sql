PIVOT (
    SELECT 'shop_orders' AS table_name FROM shop_orders
    UNION ALL SELECT 'order_items' FROM order_items
    UNION ALL SELECT 'order_payments' FROM order_payments
    UNION ALL SELECT 'order_reviews' FROM order_reviews
)
ON table_name IN ('shop_orders', 'order_items', 'order_payments', 'order_reviews') USING count(*)
