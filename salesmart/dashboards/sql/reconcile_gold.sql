-- uses: fact_order_items, date_lookup
WITH matched AS (
    SELECT (SELECT count(*) FROM shop_orders WHERE order_id = order_items.order_id) AS partners
    FROM order_items
),
checks(check_name, expected, actual) AS (
    SELECT 'row_count', count(*), (SELECT count(*) FROM fact_order_items) FROM order_items
    UNION ALL
    SELECT 'items_with_order', count(*), count(*) FILTER (WHERE partners > 0) FROM matched
    UNION ALL
    SELECT 'items_with_single_order', count(*), count(*) FILTER (WHERE partners = 1) FROM matched
    UNION ALL
    SELECT date_role || '_date_key',
        CAST(coalesce(sum(line_count) FILTER (WHERE date_key <> 0), 0) AS BIGINT),
        CAST(coalesce(sum(line_count) FILTER (WHERE full_date IS NOT NULL), 0) AS BIGINT)
    FROM (VALUES ('purchase'), ('approved'), ('delivered_carrier'), ('delivered_customer'),
        ('estimated_delivery')) AS roles(date_role)
    LEFT JOIN date_lookup USING (date_role)
    GROUP BY date_role
)
SELECT *, expected = actual AS passed FROM checks
