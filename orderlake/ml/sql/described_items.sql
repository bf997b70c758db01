-- Every item that the delay model can use, with the eight features that need no history.
WITH timed AS (
    SELECT *, date_diff('microsecond', order_approved_at, coalesce(
        order_delivered_carrier_date, (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY FROM shop_orders)
    )) / 3600e6 AS hours
    FROM shipped_items
    JOIN silver_products USING (product_id)
)
SELECT order_id, order_item_id, order_status, order_purchase_timestamp, order_delivered_customer_date, is_delayed,
    route_key, product_category_name AS category,
    coalesce(price, 0)::DOUBLE AS price, coalesce(freight_value, 0)::DOUBLE AS freight_value,
    coalesce(product_weight_g, 0) AS product_weight_g, coalesce(volume_cm3, 0) AS volume_cm3,
    coalesce(km, 0) AS distancia_km,
    coalesce(product_weight_g / nullif(volume_cm3 + 1, 0), 0) AS densidade_prod,
    coalesce(isodow(order_purchase_timestamp) - 1, 0)::INT AS dia_semana_compra,
    if(hours >= 0, hours, 24) AS handling_time_h
FROM timed
