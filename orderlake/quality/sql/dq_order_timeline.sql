SELECT order_id, problem, date_diff('microsecond', early, bound) // 1000000 AS gap_seconds
FROM shop_orders, LATERAL (VALUES
    ('approved_before_purchase', order_approved_at, order_purchase_timestamp),
    ('handed_over_before_approval', order_delivered_carrier_date, order_approved_at),
    ('delivered_before_handover', order_delivered_customer_date, order_delivered_carrier_date),
    ('delivered_before_purchase', order_delivered_customer_date, order_purchase_timestamp)
) checks(problem, early, bound)
WHERE early < bound
UNION ALL
SELECT order_id, if(order_delivered_customer_date IS NULL, 'delivered_without_date', 'date_without_status'), NULL
FROM shop_orders
WHERE coalesce(order_status = 'delivered', false) = (order_delivered_customer_date IS NULL)
