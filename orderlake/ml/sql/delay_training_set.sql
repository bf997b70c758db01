WITH labelled AS (
    SELECT *, CASE WHEN order_purchase_timestamp < TIMESTAMP '2020-07-01' THEN is_delayed END AS train_label
    FROM described_items
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
SELECT order_id, order_item_id, if(train_label IS NULL, 'holdout', 'train') AS split, is_delayed,
    count(train_label) OVER () / nullif(2 * count(train_label) OVER (PARTITION BY train_label), 0) AS class_weight,
    price, freight_value, product_weight_g, volume_cm3, distancia_km, densidade_prod, dia_semana_compra,
    coalesce(avg(train_label) FILTER (route_key IS NOT NULL) OVER (PARTITION BY route_key), 0.07) AS risk_route,
    coalesce(avg(train_label) OVER (PARTITION BY category), 0.07) AS risk_category, handling_time_h
FROM labelled
