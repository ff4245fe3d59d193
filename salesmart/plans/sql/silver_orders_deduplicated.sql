SELECT * EXCLUDE (repeats),
    CAST(sum(repeats) OVER (PARTITION BY order_id) AS BIGINT) AS copies,
    count(*) OVER (PARTITION BY order_id) AS versions
FROM (SELECT *, count(*) AS repeats FROM shop_orders GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
)
