SELECT *,
    floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6)::INT
        AS delivery_days,
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6)::INT
        AS delay_diff_days,
    coalesce(order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOUR, false)::INT
        AS is_delayed
FROM shop_orders
