-- One row per order message and declared field: its text, and that text as a number and a time.
WITH declared AS (
    SELECT 'topic_' || replace(table_name, 'shop_', '') AS topic, column_name AS field, data_type
    FROM information_schema.columns
    WHERE table_name IN ('shop_orders', 'order_items', 'order_payments', 'order_reviews')
),
objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
        AS body
    FROM order_messages
),
texts AS (
    SELECT message_id, topic, field, data_type, body IS NOT NULL AS is_object,
        CASE WHEN CAST(json_extract(body, field) AS VARCHAR) <> 'NaN'
            THEN json_extract_string(body, field) END AS value
    FROM objects JOIN declared USING (topic)
)
SELECT *,
    CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS as_number,
    CASE WHEN regexp_full_match(value,
        '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):\d\d?:\d\d?(\.\d+)?)?')
        THEN try_cast(value AS TIMESTAMP) END AS as_time
FROM texts
