WITH padded AS (
    SELECT * REPLACE (repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix
        AS customer_zip_code_prefix)
    FROM shop_customers
)
SELECT c.*, g.*, clean_name AS city_final, title_name || ', ' || upper(customer_state) || ', Brazil' AS location_full
FROM padded c
LEFT JOIN silver_geo_reference g ON geolocation_zip_code_prefix = customer_zip_code_prefix
LEFT JOIN cleaned_names ON raw_name = coalesce(geolocation_city, customer_city)
