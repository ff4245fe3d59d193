-- uses: stream_bronze_orders, stream_bronze_items, stream_bronze_payments, stream_bronze_reviews
WITH keyed AS (
    SELECT order_id, customer_id, order_status, [
        coalesce(CAST(strftime(moment, '%Y%m%d') AS INTEGER), 0)
        FOR moment IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date]
    ] AS date_keys
    FROM (FROM shop_orders UNION ALL BY NAME FROM stream_bronze_orders)
    WHERE order_id <> ''
),
paid AS (
    SELECT order_id, sum(payment_value) AS total, max(payment_installments) AS installments,
        first(payment_type ORDER BY payment_sequential, payment_type)
            FILTER (WHERE payment_type IS NOT NULL) AS main_type
    FROM (FROM order_payments UNION ALL BY NAME FROM stream_bronze_payments)
    GROUP BY order_id
),
reviewed AS (
    SELECT order_id, round_even(avg(review_score), 0) AS score
    FROM (FROM order_reviews UNION ALL BY NAME FROM stream_bronze_reviews)
    GROUP BY order_id
)
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
    date_keys[1] AS purchase_date_key, date_keys[2] AS approved_date_key,
    date_keys[3] AS delivered_carrier_date_key, date_keys[4] AS delivered_customer_date_key,
    date_keys[5] AS estimated_delivery_date_key, order_status, price, freight_value,
    coalesce(total, 0) AS payment_value_total,
        coalesce(installments, 1) AS payment_installments_max,
    coalesce(main_type, 'unknown') AS payment_type_main,
    CAST(coalesce(score, 0) AS INTEGER) AS review_score
FROM (FROM order_items UNION ALL BY NAME FROM stream_bronze_items)
JOIN keyed USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN reviewed USING (order_id)
