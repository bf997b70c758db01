SELECT customer_state, count(*) AS item_count, coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS total_freight,
    avg(freight_value) AS average_freight,
    sum(freight_value) FILTER (price IS NOT NULL) / nullif(sum(price) FILTER (freight_value IS NOT NULL), 0)
        AS freight_to_price
FROM shop_order_items
LEFT JOIN regional_orders USING (order_id)
GROUP BY customer_state
