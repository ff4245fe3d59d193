-- Every item paired with every row of its order, with its revenue, month, state and category.
-- uses: buyers
SELECT order_items.*, shop_orders.* EXCLUDE (order_id),
    coalesce(price, 0) + coalesce(freight_value, 0) AS gross,
    CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_date,
    coalesce(state, 'Unknown') AS customer_state,
    coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
FROM order_items
JOIN shop_orders USING (order_id)
LEFT JOIN buyers USING (customer_id)
LEFT JOIN (
    SELECT product_id, min(product_category_name) AS product_category_name FROM products GROUP BY 1
) USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
