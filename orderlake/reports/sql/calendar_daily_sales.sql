SELECT c.*, count(DISTINCT order_id) AS order_count, coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS gmv
FROM calendar_days c
LEFT JOIN fato_vendas ON fk_data_venda = id_data
GROUP BY ALL
