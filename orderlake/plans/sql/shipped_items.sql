-- The items whose order, customer and seller are known, with their route and its length.
WITH joined AS (
    SELECT i.*, o.* EXCLUDE (order_id), seller_state || '_' || customer_state AS route_key,
        pow(sin(radians(c.geolocation_lat - s.geolocation_lat) / 2), 2)
            + cos(radians(c.geolocation_lat)) * cos(radians(s.geolocation_lat))
            * pow(sin(radians(c.geolocation_lng - s.geolocation_lng) / 2), 2) AS spread
    FROM shop_order_items i
    JOIN silver_orders o USING (order_id)
    JOIN silver_customers c USING (customer_id)
    JOIN silver_sellers s USING (seller_id)
)
SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN spread > 1 THEN 1 WHEN spread < 0 THEN 0 ELSE spread END)) AS km FROM joined
