WITH items AS (
    SELECT regiao, coalesce(year(order_purchase_timestamp)::VARCHAR, '(Unknown)') AS ano,
        coalesce(product_category_name, '(Unknown)') AS category, order_id, freight_value, is_delayed
    FROM shop_order_items
    JOIN deliveries USING (order_id)
    LEFT JOIN dim_produtos USING (product_id)
)
SELECT coalesce(i.regiao, '(All)') AS regiao, coalesce(i.ano, '(All)') AS ano,
    coalesce(i.category, '(All)') AS category,
    count(*) AS item_count, coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS total_freight,
    count(DISTINCT order_id) AS delivered_orders, count(DISTINCT order_id) FILTER (is_delayed = 1) AS late_orders,
    late_orders / delivered_orders AS delay_rate
FROM items i
GROUP BY CUBE (i.regiao, i.ano, i.category)
HAVING count(*) > 0
