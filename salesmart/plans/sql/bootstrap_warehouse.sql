-- uses: csv_rows
WITH ordered AS (
    SELECT filled_texts[1] AS order_id, filled_texts[2] AS customer_id,
        filled_texts[3] AS order_status,
        [coalesce(CAST(strftime(moment, '%Y%m%d') AS INTEGER), 0) FOR moment IN times] AS date_keys
    FROM csv_rows
    WHERE dataset = 'shop_orders' AND filled_texts[1] <> 'Unknown'
),
paid AS (
    SELECT filled_texts[1] AS order_id, sum(filled_numbers[5]) AS total,
        max(filled_integers[4]) AS installments
    FROM csv_rows WHERE dataset = 'order_payments' GROUP BY 1
),
reviewed AS (
    SELECT filled_texts[2] AS order_id, avg(filled_integers[3]) AS score
    FROM csv_rows WHERE dataset = 'order_reviews' GROUP BY 1
)
SELECT order_id, filled_integers[2] AS order_item_id, customer_id, filled_texts[3] AS product_id,
    filled_texts[4] AS seller_id, date_keys[4] AS purchase_date_key,
    date_keys[5] AS approved_date_key, date_keys[6] AS delivered_carrier_date_key,
    date_keys[7] AS delivered_customer_date_key, date_keys[8] AS estimated_delivery_date_key,
    order_status, filled_numbers[6] AS price, filled_numbers[7] AS freight_value,
    coalesce(total, 0) AS payment_value_total,
    coalesce(installments, 0) AS payment_installments_max, 'credit_card' AS payment_type_main,
    CAST(trunc(coalesce(score, 0)) AS INTEGER) AS review_score
FROM ordered
JOIN csv_rows ON dataset = 'order_items' AND filled_texts[1] = order_id
LEFT JOIN paid USING (order_id)
LEFT JOIN reviewed USING (order_id)
