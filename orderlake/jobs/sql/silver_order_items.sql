SELECT *, (price + freight_value)::DECIMAL(11, 2) AS total_value FROM shop_order_items
