-- uses: calendar
SELECT calendar.*, count(order_id) AS purchases
FROM calendar LEFT JOIN shop_orders ON CAST(order_purchase_timestamp AS DATE) = full_date
GROUP BY ALL
