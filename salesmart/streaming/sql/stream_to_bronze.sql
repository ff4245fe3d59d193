-- uses: bronze_verdicts
SELECT table_name, count(message_id) AS message_count,
    count(*) FILTER (WHERE is_written) AS rows_written,
    count(*) FILTER (WHERE NOT is_written) AS rows_rejected
FROM (VALUES ('bronze_orders'), ('bronze_order_items'), ('bronze_order_payments'),
    ('bronze_order_reviews')) AS targets(table_name)
LEFT JOIN bronze_verdicts USING (table_name)
GROUP BY table_name
