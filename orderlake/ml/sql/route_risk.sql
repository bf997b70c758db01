SELECT route_key, count(*) AS item_count, sum(is_delayed)::BIGINT AS late_items, avg(is_delayed) AS risk
FROM shipped_items
WHERE order_delivered_customer_date IS NOT NULL AND route_key IS NOT NULL
GROUP BY route_key
