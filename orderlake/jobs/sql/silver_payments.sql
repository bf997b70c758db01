SELECT * FROM shop_order_payments WHERE payment_value > 0
