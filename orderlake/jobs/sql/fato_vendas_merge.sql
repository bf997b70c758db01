WITH different AS (
    SELECT order_id, order_item_id, customer_id, order_status, order_purchase_timestamp AS horario_venda,
        strftime(order_purchase_timestamp, '%Y%m%d')::INT AS fk_data_venda, delivery_days, delay_diff_days, is_delayed
    FROM shop_order_items
    JOIN newest_changes USING (order_id)
    EXCEPT
    SELECT order_id, order_item_id, customer_id, order_status, horario_venda, fk_data_venda, delivery_days,
        delay_diff_days, is_delayed
    FROM fato_vendas
)
SELECT *, if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'completed') AS action FROM different
