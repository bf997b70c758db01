SELECT coalesce(fk_data_venda // 100, 0) AS ano_mes, count(*) AS item_count,
    coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS gmv, if(ano_mes BETWEEN 202010 AND 202012, 2, 1) AS load_number
FROM fato_vendas
GROUP BY ano_mes
