-- uses: strict_fields
SELECT message_id, topic,
    CASE WHEN is_object THEN CAST(count(*) - count(value) AS INTEGER) END AS null_fields,
    CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN bool_or(value IS NULL
            AND field IN ('order_id', 'order_item_id', 'payment_sequential', 'review_id'))
            THEN 'null_key'
        WHEN bool_or(length(value) > CASE
            WHEN data_type = 'VARCHAR' AND ends_with(field, '_id') THEN 32
            WHEN field IN ('order_status', 'payment_type') THEN 20
            WHEN field = 'review_comment_title' THEN 255
        END) THEN 'too_long'
        WHEN bool_or(value IS NOT NULL AND CASE data_type
            WHEN 'INTEGER'
                THEN NOT regexp_full_match(value, '[+-]?\d+') OR try_cast(value AS INTEGER) IS NULL
            WHEN 'DOUBLE' THEN as_number IS NULL
            WHEN 'TIMESTAMP' THEN as_time IS NULL
        END) THEN 'bad_type'
    END AS reject_reason
FROM strict_fields
GROUP BY message_id, topic, is_object
