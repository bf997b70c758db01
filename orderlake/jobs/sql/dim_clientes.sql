SELECT customer_id, customer_unique_id, city_final, customer_state, coalesce(regiao, 'Outros') AS regiao,
    location_full, geolocation_lat, geolocation_lng
FROM silver_customers
LEFT JOIN state_regions USING (customer_state)
