SELECT 'silver_customers' AS table_name, 7 AS column_count, count(*) AS row_count,
    count(DISTINCT customer_id) AS key_count
FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'silver_sellers', 6, count(*), count(DISTINCT seller_id)
FROM (SELECT DISTINCT * FROM sellers)
UNION ALL
SELECT 'silver_products', 6, count(*), count(DISTINCT product_id) FROM products
UNION ALL
SELECT 'silver_orders', 8, count(*), count(DISTINCT order_id) FROM shop_orders
UNION ALL
SELECT 'silver_order_items', 7, count(*), count(DISTINCT (order_id, order_item_id)) FROM order_items
UNION ALL
SELECT 'silver_order_payments', 5, count(*), count(DISTINCT (order_id, payment_sequential))
FROM order_payments
UNION ALL
SELECT 'silver_order_reviews', 5, count(*), count(DISTINCT (review_id, order_id)) FROM order_reviews
