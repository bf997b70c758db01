SELECT ano, mes, count(*) AS delivered_orders, sum(is_delayed)::BIGINT AS late_orders, avg(is_delayed) AS delay_rate,
    avg(delay_diff_days) FILTER (is_delayed = 1) AS average_days_late
FROM deliveries
LEFT JOIN calendar_days ON data = order_purchase_timestamp::DATE
GROUP BY ALL
