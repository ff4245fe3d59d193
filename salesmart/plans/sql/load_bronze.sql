-- uses: csv_values
WITH declared AS (
    SELECT table_name, column_name, ordinal_position AS place, data_type
    FROM information_schema.columns
    WHERE table_name IN ('customers', 'sellers', 'products', 'geolocation', 'category_translation',
        'shop_orders', 'order_items', 'order_payments', 'order_reviews')
),
cells AS (
    SELECT table_name, column_name, record_id,
        CASE data_type
            WHEN 'VARCHAR' THEN length(coalesce(as_text, 'Unknown'))
            WHEN 'INTEGER' THEN as_integer
            WHEN 'DOUBLE' THEN as_number
        END AS amount,
        CASE data_type
            WHEN 'VARCHAR' THEN coalesce(as_text, 'Unknown') = 'Unknown'
            WHEN 'TIMESTAMP' THEN as_time IS NULL
            ELSE coalesce(amount, 0) = 0
        END AS is_default,
        CASE data_type WHEN 'TIMESTAMP' THEN as_time END AS stored_time
    FROM declared
    LEFT JOIN csv_values ON dataset = table_name AND csv_values.place = declared.place
)
SELECT table_name, column_name, count(record_id) AS row_count,
    count(record_id) FILTER (WHERE is_default) AS default_count,
    coalesce(sum(amount) FILTER (WHERE record_id IS NOT NULL), 0) AS value_sum,
    max(stored_time) AS latest_time
FROM cells
GROUP BY table_name, column_name
