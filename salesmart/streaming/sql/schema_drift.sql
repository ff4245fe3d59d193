-- uses: message_fields
WITH objects AS MATERIALIZED (
    SELECT * FROM order_messages
    WHERE message_id IN (SELECT message_id FROM message_fields WHERE is_object)
),
names AS (
    SELECT topic, unnest(json_keys(payload)) AS field FROM objects
    UNION
    SELECT topic, field FROM message_fields WHERE is_object
),
sightings AS (
    SELECT topic, field, data_type, logged_at, CASE
        WHEN NOT list_contains(json_keys(payload), field) THEN 'absent'
        WHEN CAST(json_extract(payload, field) AS VARCHAR)
            IN ('null', 'NaN', '"nan"', '"None"', '"NaT"', '""') THEN 'missing'
        WHEN data_type = 'DOUBLE' AND as_number IS NULL
            OR data_type = 'INTEGER' AND try_cast(trunc(as_number) AS INTEGER) IS NULL
            OR data_type = 'TIMESTAMP' AND (as_time IS NULL OR contains(value, '.'))
            THEN 'unreadable'
        ELSE 'value'
    END AS state
    FROM objects JOIN names USING (topic) LEFT JOIN message_fields USING (message_id, topic, field)
)
SELECT topic, field AS field_name, data_type IS NOT NULL AS is_declared,
    count(*) FILTER (WHERE state = 'absent') AS absent_count,
    count(*) FILTER (WHERE state = 'missing') AS missing_count,
    count(*) FILTER (WHERE state = 'unreadable') AS unreadable_count,
    count(*) FILTER (WHERE state = 'value') AS value_count,
    min(logged_at) FILTER (WHERE state <> 'absent') AS first_seen,
    max(logged_at) FILTER (WHERE state <> 'absent') AS last_seen
FROM sightings
GROUP BY ALL
