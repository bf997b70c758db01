WITH padded AS (
    SELECT * REPLACE (repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix
        AS seller_zip_code_prefix)
    FROM shop_sellers
)
SELECT s.*, g.*, clean_name AS city_final, title_name || ', ' || upper(seller_state) || ', Brazil' AS location_full
FROM padded s
LEFT JOIN silver_geo_reference g ON geolocation_zip_code_prefix = seller_zip_code_prefix
LEFT JOIN cleaned_names ON raw_name = coalesce(geolocation_city, seller_city)
