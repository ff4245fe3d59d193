-- The smallest complete point of each zip prefix.
SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
FROM geolocation
WHERE zip IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY lat, lng) = 1
