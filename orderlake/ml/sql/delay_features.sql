SELECT order_id, order_item_id, price, freight_value, product_weight_g, volume_cm3, distancia_km, densidade_prod,
    dia_semana_compra, coalesce(r.risk, 0.07) AS risk_route, coalesce(c.risk, 0.07) AS risk_category, handling_time_h
FROM described_items
LEFT JOIN route_risk r USING (route_key)
LEFT JOIN category_risk c USING (category)
WHERE order_status IN ('processing', 'invoiced', 'shipped')
