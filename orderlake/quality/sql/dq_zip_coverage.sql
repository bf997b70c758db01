SELECT entity, state, count(*) AS row_count, count(*) FILTER (geolocation_zip_code_prefix IS NULL) AS unmatched,
    count(geolocation_zip_code_prefix) FILTER (geolocation_lat + geolocation_lng IS NULL) AS no_position,
    count(geolocation_city_normalized) FILTER (clean_name IS NULL OR clean_name <> geolocation_city_normalized)
        AS city_changed,
    count(*) FILTER (geolocation_state <> state) AS state_conflicts
FROM (
    SELECT 'customer' AS entity, customer_state AS state, customer_city AS raw_name, COLUMNS('geolocation_.*')
        FROM silver_customers
    UNION ALL
    SELECT 'seller', seller_state, seller_city, COLUMNS('geolocation_.*') FROM silver_sellers
)
LEFT JOIN cleaned_names USING (raw_name)
GROUP BY ALL
