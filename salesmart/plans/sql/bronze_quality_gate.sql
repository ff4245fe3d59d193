WITH judged(table_name, row_key, whole_row, missing, overlong) AS (
    SELECT 'shop_orders', [order_id], to_json(t), order_purchase_timestamp IS NULL,
        greatest(length(order_id), length(customer_id)) > 32 OR length(order_status) > 20
    FROM shop_orders AS t
    UNION ALL
    SELECT 'order_items', [order_id, CAST(order_item_id AS VARCHAR)], to_json(t),
        shipping_limit_date IS NULL,
        greatest(length(order_id), length(product_id), length(seller_id)) > 32
    FROM order_items AS t
    UNION ALL
    SELECT 'order_payments', [order_id, CAST(payment_sequential AS VARCHAR)], to_json(t), false,
        length(order_id) > 32 OR length(payment_type) > 20
    FROM order_payments AS t
    UNION ALL
    SELECT 'order_reviews', [review_id, order_id], to_json(t), review_creation_date IS NULL,
        greatest(length(review_id), length(order_id)) > 32 OR length(review_comment_title) > 255
    FROM order_reviews AS t
    UNION ALL
    SELECT 'customers', [customer_id], to_json(t), customer_unique_id IS NULL,
        greatest(length(customer_id), length(customer_unique_id)) > 32
        OR length(customer_zip_code_prefix) > 10 OR length(customer_city) > 50
        OR length(customer_state) > 2
    FROM customers AS t
    UNION ALL
    SELECT 'sellers', [seller_id], to_json(t), false,
        length(seller_id) > 32 OR length(seller_zip_code_prefix) > 10 OR length(seller_city) > 50
        OR length(seller_state) > 2
    FROM sellers AS t
    UNION ALL
    SELECT 'products', [product_id], to_json(t), false,
        length(product_id) > 32 OR length(product_category_name) > 60
    FROM products AS t
),
versioned AS (
    SELECT *, count(DISTINCT whole_row) OVER (PARTITION BY table_name, row_key) AS versions
    FROM judged
)
SELECT table_name, count(whole_row) AS row_count,
    count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
    count(DISTINCT row_key) FILTER (WHERE versions > 1) AS conflicting_keys,
    count(*) FILTER (WHERE missing) AS missing_required,
    count(*) FILTER (WHERE overlong) AS too_long
FROM (VALUES ('shop_orders'), ('order_items'), ('order_payments'), ('order_reviews'),
    ('customers'), ('sellers'), ('products')) AS gated(table_name)
LEFT JOIN versioned USING (table_name)
GROUP BY table_name
