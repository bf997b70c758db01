-- The sightings that have a ZIP, with its leading zeros restored.
SELECT repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix AS zip, *
FROM shop_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
