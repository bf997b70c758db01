SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_count, avg(km) AS average_km,
    avg(freight_value) AS average_freight, avg(is_delayed) AS delay_rate
FROM shipped_items
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY band_km
