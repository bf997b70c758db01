SELECT c.customer_state, city_final, count(*) AS delivered_orders, avg(delivery_days) AS average_delivery_days,
    max(delivery_days) AS max_delivery_days
FROM deliveries
JOIN silver_customers c USING (customer_id)
WHERE delivery_days IS NOT NULL
GROUP BY ALL
