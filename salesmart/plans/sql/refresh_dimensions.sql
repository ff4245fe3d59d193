-- uses: csv_rows
WITH delivered AS MATERIALIZED (SELECT dataset, filled_texts AS f FROM csv_rows),
versions (dimension, member_id, person, city, state, product_category_name, is_old) AS (
    SELECT 'customer', customer_id, customer_unique_id, customer_city, customer_state, NULL, true
    FROM customers
    UNION ALL SELECT 'seller', seller_id, NULL, seller_city, seller_state, NULL, true FROM sellers
    UNION ALL SELECT 'product', product_id, NULL, NULL, NULL, product_category_name, true
        FROM products
    UNION ALL SELECT 'customer', f[1], f[2], f[4], f[5], NULL, false
        FROM delivered WHERE dataset = 'customers'
    UNION ALL SELECT 'seller', f[1], NULL, f[3], f[4], NULL, false
        FROM delivered WHERE dataset = 'sellers'
    UNION ALL SELECT 'product', f[1], NULL, NULL, NULL, f[2], false
        FROM delivered WHERE dataset = 'products'
),
described AS (
    SELECT *, [person, city, state, coalesce(product_category_name_english, product_category_name)]
        AS attributes
    FROM versions LEFT JOIN category_translation USING (product_category_name)
    WHERE member_id <> 'Unknown'
),
members AS (
    SELECT dimension, member_id,
        first(attributes ORDER BY state, city, person, product_category_name) AS chosen,
        first(attributes ORDER BY state, city, person, product_category_name)
            FILTER (WHERE is_old) AS earlier
    FROM described
    GROUP BY ALL
),
used AS (
    SELECT unnest(['customer', 'seller', 'product']) AS dimension,
        unnest([customer_id, seller_id, product_id]) AS member_id
    FROM (
        SELECT order_id, customer_id FROM shop_orders
        UNION ALL SELECT f[1], f[2] FROM delivered WHERE dataset = 'shop_orders'
    )
    JOIN (
        SELECT order_id, product_id, seller_id FROM order_items
        UNION ALL SELECT f[1], f[3], f[4] FROM delivered WHERE dataset = 'order_items'
    ) USING (order_id)
    WHERE order_id <> 'Unknown'
)
SELECT dimension, member_id, chosen[1] AS customer_unique_id, chosen[2] AS city,
    chosen[3] AS state, chosen[4] AS category,
    CASE WHEN earlier IS NULL THEN 'added' WHEN earlier IS DISTINCT FROM chosen THEN 'changed'
        ELSE 'same' END AS change,
    coalesce(lines, 0) AS line_count
FROM members
LEFT JOIN (SELECT *, count(*) AS lines FROM used GROUP BY ALL) USING (dimension, member_id)
