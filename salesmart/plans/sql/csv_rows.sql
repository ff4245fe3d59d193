-- One row per well-formed CSV record, its fields as lists: plain, and with bronze's defaults.
-- uses: csv_values
SELECT record_id, dataset,
    list(as_text ORDER BY place) AS texts,
    list(as_number ORDER BY place) AS numbers,
    list(as_integer ORDER BY place) AS integers,
    list(as_time ORDER BY place) AS times,
    list(coalesce(as_text, 'Unknown') ORDER BY place) AS filled_texts,
    list(coalesce(as_number, 0) ORDER BY place) AS filled_numbers,
    list(coalesce(as_integer, 0) ORDER BY place) AS filled_integers
FROM csv_values
GROUP BY record_id, dataset
