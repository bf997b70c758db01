SELECT ano, mes, count(*) AS item_count, coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS gmv
FROM fato_vendas
LEFT JOIN calendar_days ON id_data = fk_data_venda
GROUP BY ALL
