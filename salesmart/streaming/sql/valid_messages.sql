-- The messages that pass the row constraints, with their place in the log and fields by name.
-- uses: check_constraints
SELECT message_id, topic, logged_at, payload, texts, times, texts['order_id'] AS order_id,
    row_number() OVER (ORDER BY logged_at, message_id) AS arrival
FROM order_messages
JOIN check_constraints USING (message_id, topic)
JOIN (
    SELECT message_id, map(list(field), list(value)) AS texts,
        map(list(field), list(as_time)) AS times
    FROM strict_fields GROUP BY message_id
) USING (message_id)
WHERE reject_reason IS NULL
