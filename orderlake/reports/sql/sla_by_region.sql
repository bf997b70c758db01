SELECT regiao, count(*) AS delivered_orders, sum(is_delayed)::BIGINT AS late_orders, avg(is_delayed) AS delay_rate,
    avg(delivery_days) AS average_delivery_days, avg(delay_diff_days) AS average_delay_days
FROM deliveries
GROUP BY regiao
