SELECT order_id, customer_id, order_status,
    floor(date_diff('microsecond', order_purchase_timestamp, present) / 86400e6)::INT AS days_under_way,
    floor(date_diff('microsecond', order_estimated_delivery_date, present) / 86400e6)::INT AS days_past_promise,
    coalesce(days_past_promise > 0, false)::INT AS is_overdue
FROM (SELECT *, max(order_purchase_timestamp) OVER () + INTERVAL 1 DAY AS present FROM shop_orders)
WHERE order_status IN ('processing', 'invoiced', 'shipped')
