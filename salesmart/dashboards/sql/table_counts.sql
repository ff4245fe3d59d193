SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM shop_orders
UNION ALL SELECT 'order_items', count(*), count(DISTINCT order_id) FROM order_items
UNION ALL SELECT 'order_payments', count(*), count(DISTINCT order_id) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), count(DISTINCT order_id) FROM order_reviews
