SELECT ano, mes, count(DISTINCT order_id) AS order_count,
    coalesce(sum(price + freight_value), 0) / order_count AS average_ticket, count(*) / order_count AS items_per_order
FROM fato_vendas
LEFT JOIN calendar_days ON id_data = fk_data_venda
GROUP BY ano, mes
