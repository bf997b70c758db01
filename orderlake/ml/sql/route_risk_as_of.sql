SELECT i.order_id, i.order_item_id, i.route_key, count(h.order_id) AS history_items,
    count(*) FILTER (h.is_delayed = 1) AS late_items, coalesce(avg(h.is_delayed), 0.07) AS risk_route
FROM shipped_items i
LEFT JOIN shipped_items h
    ON h.route_key = i.route_key AND h.order_id <> i.order_id
        AND h.order_delivered_customer_date < i.order_purchase_timestamp
WHERE i.route_key IS NOT NULL AND i.order_purchase_timestamp IS NOT NULL
GROUP BY ALL
