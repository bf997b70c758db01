WITH cities AS (
    SELECT zip, geolocation_city FROM padded_sightings WHERE geolocation_city IS NOT NULL GROUP BY zip, geolocation_city
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, geolocation_city) = 1
), states AS (
    SELECT zip, geolocation_state
        FROM padded_sightings WHERE geolocation_state IS NOT NULL GROUP BY zip, geolocation_state
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, geolocation_state) = 1
), positions AS (
    SELECT zip,
        avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS geolocation_lat,
        avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS geolocation_lng
    FROM padded_sightings
    GROUP BY zip
)
SELECT zip AS geolocation_zip_code_prefix, geolocation_city, geolocation_state, geolocation_lat, geolocation_lng,
    clean_name AS geolocation_city_normalized
FROM positions
LEFT JOIN cities USING (zip)
LEFT JOIN states USING (zip)
LEFT JOIN cleaned_names ON raw_name = geolocation_city
