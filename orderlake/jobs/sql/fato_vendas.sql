SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_purchase_timestamp AS horario_venda,
    strftime(order_purchase_timestamp, '%Y%m%d')::INT AS fk_data_venda, order_status, price, freight_value,
    TRY_CAST(total_value AS DECIMAL(10, 2)) AS total_value, delivery_days, delay_diff_days, is_delayed
FROM silver_order_items
LEFT JOIN silver_orders USING (order_id)
