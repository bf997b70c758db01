SELECT customer_unique_id, coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS ltv,
    count(DISTINCT order_id) AS order_count, min(horario_venda) AS first_purchase, max(horario_venda) AS last_purchase
FROM fato_vendas
JOIN shop_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
