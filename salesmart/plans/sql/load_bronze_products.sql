-- uses: csv_rows
SELECT filled_texts[1] AS product_id, filled_texts[2] AS product_category_name,
    filled_integers[3] AS product_name_length, filled_integers[4] AS product_description_length,
    filled_integers[5] AS product_photos_qty, filled_numbers[6] AS product_weight_g,
    filled_numbers[7] AS product_length_cm, filled_numbers[8] AS product_height_cm,
    filled_numbers[9] AS product_width_cm
FROM csv_rows
WHERE dataset = 'products'
