-- uses: order_summary
WITH main_types AS (
    SELECT order_id, first(payment_type ORDER BY payment_sequential, payment_type) AS main_type
    FROM order_payments WHERE payment_type IS NOT NULL GROUP BY order_id
),
keyed AS (
    SELECT order_id, customer_id, order_status, [
        coalesce(CAST(strftime(moment, '%Y%m%d') AS INTEGER), 0)
        FOR moment IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date]
    ] AS date_keys
    FROM shop_orders
)
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
    date_keys[1] AS purchase_date_key, date_keys[2] AS approved_date_key,
    date_keys[3] AS delivered_carrier_date_key, date_keys[4] AS delivered_customer_date_key,
    date_keys[5] AS estimated_delivery_date_key, order_status, price, freight_value,
    payment_value_total, payment_installments_max,
    coalesce(main_type, 'unknown') AS payment_type_main, review_score
FROM order_items
JOIN keyed USING (order_id)
JOIN order_summary USING (order_id)
LEFT JOIN main_types USING (order_id)
