SELECT product_id,
    coalesce(product_category_name_english, product_category_name) AS product_category_name_english,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products LEFT JOIN category_translation USING (product_category_name)
