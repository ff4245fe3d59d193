-- One row per JSON object, with its fields by name under bronze's rules for each type.
-- uses: message_fields
SELECT message_id, topic,
    map(list(field), list(CASE WHEN value NOT IN ('nan', 'None', 'NaT') THEN value ELSE '' END))
        AS texts,
    map(list(field), list(coalesce(as_number, 0))) AS numbers,
    map(list(field), list(coalesce(try_cast(trunc(as_number) AS INTEGER), 0))) AS integers,
    map(list(field), list(CASE WHEN NOT contains(value, '.') THEN as_time END)) AS times
FROM message_fields
WHERE is_object
GROUP BY message_id, topic
