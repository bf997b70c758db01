SELECT seller_id, city_final, seller_state, location_full, geolocation_lat, geolocation_lng FROM silver_sellers
