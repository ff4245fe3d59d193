-- uses: order_lines
WITH days AS (
    SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS day_of_week,
        dayname(order_purchase_timestamp) AS day_name,
        CAST(isodow(order_purchase_timestamp) > 5 AS INTEGER) AS is_weekend,
        count(DISTINCT order_id) AS order_count, sum(gross) AS revenue
    FROM order_lines
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, order_count / sum(order_count) OVER () AS order_share,
    sum(order_count) OVER (PARTITION BY is_weekend) / sum(order_count) OVER () AS day_type_share
FROM days
