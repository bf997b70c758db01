SELECT fk_data_venda, if(fk_data_venda < 20160101, 'before', 'after') AS side, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS gmv
FROM fato_vendas
WHERE fk_data_venda NOT IN (SELECT id_data FROM calendar_days)
GROUP BY ALL
