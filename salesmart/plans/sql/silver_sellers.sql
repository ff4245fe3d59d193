-- uses: geo_by_zip
SELECT DISTINCT sellers.*, coalesce(lat, 0) AS seller_lat, coalesce(lng, 0) AS seller_lng
FROM sellers LEFT JOIN geo_by_zip ON zip = seller_zip_code_prefix
