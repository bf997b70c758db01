-- The change with the highest id of each order, with the delivery figures that follow from it.
SELECT *,
    floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6)::INT
        AS delivery_days,
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6)::INT
        AS delay_diff_days,
    coalesce(delay_diff_days > 0, false)::INT AS is_delayed
FROM silver_order_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id)
