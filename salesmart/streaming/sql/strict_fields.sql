-- The message fields with all eight null tokens read as null.
-- uses: message_fields
SELECT * REPLACE (
    CASE WHEN value NOT IN ('nan', 'NaN', 'None', 'NaT', 'none', 'null', 'NULL', '') THEN value END
    AS value
)
FROM message_fields
