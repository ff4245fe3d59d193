WITH one_customer AS (
    SELECT DISTINCT ON (customer_id) * FROM customers
    ORDER BY customer_id, customer_state, customer_city, customer_unique_id
),
one_seller AS (
    SELECT DISTINCT ON (seller_id) * FROM sellers ORDER BY seller_id, seller_state, seller_city
),
one_product AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id, product_category_name
)
SELECT order_id, order_item_id, customer_id, seller_id, product_id, price, customer_unique_id,
    customer_city, customer_state, seller_city, seller_state,
    coalesce(product_category_name_english, product_category_name) AS product_category_name_english
FROM order_items
JOIN shop_orders USING (order_id)
LEFT JOIN one_customer USING (customer_id)
LEFT JOIN one_seller USING (seller_id)
LEFT JOIN one_product USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
