SELECT product_id, product_category_name, product_weight_g, volume_cm3 FROM silver_products
