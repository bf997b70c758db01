SELECT * FROM fato_vendas ANTI JOIN sales_quarantine USING (order_id, order_item_id)
