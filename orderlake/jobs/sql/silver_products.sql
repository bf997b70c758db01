WITH filled AS (
    SELECT product_id, coalesce(clean_name, 'outros') AS product_category_name,
        product_name_length, product_description_length, product_photos_qty,
        coalesce(nullif(product_weight_g, 0), median(product_weight_g::DOUBLE) FILTER (product_weight_g > 0) OVER ())
            AS product_weight_g,
        coalesce(nullif(product_length_cm, 0), median(product_length_cm::DOUBLE) FILTER (product_length_cm > 0) OVER ())
            AS product_length_cm,
        coalesce(nullif(product_height_cm, 0), median(product_height_cm::DOUBLE) FILTER (product_height_cm > 0) OVER ())
            AS product_height_cm,
        coalesce(nullif(product_width_cm, 0), median(product_width_cm::DOUBLE) FILTER (product_width_cm > 0) OVER ())
            AS product_width_cm
    FROM shop_products
    LEFT JOIN cleaned_names ON raw_name = product_category_name
)
SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume_cm3 FROM filled
