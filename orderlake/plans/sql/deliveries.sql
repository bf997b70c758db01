-- The delivered orders in which something was sold.
SELECT *
FROM regional_orders
WHERE order_delivered_customer_date IS NOT NULL AND order_id IN (SELECT order_id FROM shop_order_items)
