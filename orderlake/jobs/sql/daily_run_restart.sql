SELECT fk_data_venda // 100 AS ano_mes, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS gmv
FROM published_sales
GROUP BY ano_mes
