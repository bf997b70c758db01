SELECT ['month', 'year', NULL, 'total'][grouping(ano, mes) + 1] AS level, ano, mes,
    coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS gmv, count(DISTINCT order_id) AS order_count,
    gmv / order_count AS average_ticket,
    count(DISTINCT order_id) FILTER (order_delivered_customer_date IS NOT NULL) AS delivered_orders,
    count(DISTINCT order_id) FILTER (is_delayed = 1) AS late_orders,
    late_orders / nullif(delivered_orders, 0) AS delay_rate
FROM silver_order_items
JOIN silver_orders USING (order_id)
JOIN calendar_days ON data = order_purchase_timestamp::DATE
GROUP BY ROLLUP (ano, mes)
HAVING count(*) > 0
