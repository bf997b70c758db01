SELECT order_id, order_item_id, order_status, total_value, is_delayed, ano, mes, is_fim_de_semana,
    product_category_name,
    customer_unique_id, regiao, c.location_full AS customer_location, seller_state, s.location_full AS seller_location
FROM fato_vendas
LEFT JOIN calendar_days ON id_data = fk_data_venda
LEFT JOIN dim_produtos USING (product_id)
LEFT JOIN dim_clientes c USING (customer_id)
LEFT JOIN dim_vendedores s USING (seller_id)
