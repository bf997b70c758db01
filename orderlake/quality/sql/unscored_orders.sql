SELECT order_id, order_status, (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.order_id) AS item_count,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM shop_order_items) THEN 'no_items'
        WHEN customer_id IN (SELECT customer_id FROM shop_customers) THEN 'no_usable_item'
        ELSE 'unknown_customer'
    END AS reason
FROM shop_orders o
ANTI JOIN described_items USING (order_id)
WHERE order_status IN ('processing', 'invoiced', 'shipped')
