-- One row per field of each well-formed CSV record, read as text, number, integer and time.
WITH widths(dataset, width) AS (
    VALUES ('customers', 5), ('sellers', 4), ('products', 9), ('geolocation', 5),
        ('category_translation', 2), ('shop_orders', 8), ('order_items', 7),
        ('order_payments', 5), ('order_reviews', 7)
),
split AS (
    SELECT record_id, dataset, record_text, width,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields
    FROM csv_records JOIN widths USING (dataset)
    WHERE NOT is_header
),
raw AS (
    SELECT record_id, dataset, unnest(range(1, width + 1)) AS place, unnest(fields) AS field
    FROM split
    WHERE len(fields) = width AND array_to_string(fields, ',') = record_text
),
unquoted AS (
    SELECT *, CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS value
    FROM raw
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(value AS DOUBLE) END AS decimal_value
    FROM unquoted
)
SELECT record_id, dataset, place,
    CASE WHEN value NOT IN ('', 'nan', 'None') THEN value END AS as_text,
    CASE WHEN isfinite(decimal_value) THEN decimal_value END AS as_number,
    try_cast(trunc(decimal_value) AS INTEGER) AS as_integer,
    CASE WHEN regexp_full_match(value,
        '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):\d\d?:\d\d?(\.\d+)?)?')
        THEN try_cast(value AS TIMESTAMP) END AS as_time
FROM parsed
