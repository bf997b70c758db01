SELECT strftime(order_purchase_timestamp, '%Y%m')::INT AS ano_mes, payment_type, count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count, sum(payment_value)::DECIMAL(20, 2) AS paid_value,
    avg(payment_installments) AS average_installments,
    paid_value / sum(paid_value) OVER (PARTITION BY ano_mes) AS value_share
FROM silver_payments
LEFT JOIN shop_orders USING (order_id)
GROUP BY ano_mes, payment_type
