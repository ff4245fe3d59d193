-- uses: geo_by_zip
SELECT DISTINCT customers.*, coalesce(lat, 0) AS customer_lat, coalesce(lng, 0) AS customer_lng
FROM customers LEFT JOIN geo_by_zip ON zip = customer_zip_code_prefix
