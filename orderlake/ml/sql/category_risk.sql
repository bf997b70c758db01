SELECT product_category_name AS category, count(*) AS item_count, sum(is_delayed)::BIGINT AS late_items,
    avg(is_delayed) AS risk
FROM shop_order_items
JOIN deliveries USING (order_id)
JOIN dim_produtos USING (product_id)
GROUP BY category
