SELECT raw_name, clean_name, title_name, count(*) AS uses
FROM (
    SELECT geolocation_city AS raw_name FROM shop_geolocation
    UNION ALL SELECT customer_city FROM shop_customers
    UNION ALL SELECT seller_city FROM shop_sellers
)
JOIN cleaned_names USING (raw_name)
GROUP BY ALL
