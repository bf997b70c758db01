-- Silver orders with the state and region of their customer.
SELECT o.*, c.customer_state, coalesce(r.regiao, 'Outros') AS regiao
FROM silver_orders o
LEFT JOIN shop_customers c USING (customer_id)
LEFT JOIN state_regions r USING (customer_state)
