SELECT row_number() OVER (ORDER BY sum(is_delayed) / count(*) DESC, count(*) DESC, customer_state)::INT AS position,
    customer_state, regiao, count(*) AS delivered_orders, sum(is_delayed)::BIGINT AS late_orders,
    avg(is_delayed) AS delay_rate
FROM deliveries
WHERE regiao <> 'Outros'
GROUP BY customer_state, regiao
QUALIFY position <= 10
