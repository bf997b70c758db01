WITH measured (table_name, first_key, second_key, column_name) AS (
    SELECT 'dim_clientes', customer_id, NULL, CASE
        WHEN length(customer_id) > 50 THEN 'customer_id'
        WHEN length(customer_unique_id) > 50 THEN 'customer_unique_id'
        WHEN length(city_final) > 100 THEN 'city_final'
        WHEN length(customer_state) > 2 THEN 'customer_state'
        WHEN length(location_full) > 255 THEN 'location_full'
    END FROM dim_clientes
    UNION ALL
    SELECT 'dim_produtos', product_id, NULL, CASE
        WHEN length(product_id) > 50 THEN 'product_id'
        WHEN length(product_category_name) > 100 THEN 'product_category_name'
    END FROM dim_produtos
    UNION ALL
    SELECT 'dim_vendedores', seller_id, NULL, CASE
        WHEN length(seller_id) > 50 THEN 'seller_id'
        WHEN length(city_final) > 100 THEN 'city_final'
        WHEN length(seller_state) > 2 THEN 'seller_state'
        WHEN length(location_full) > 255 THEN 'location_full'
    END FROM dim_vendedores
    UNION ALL
    SELECT 'fato_pagamentos', order_id, payment_sequential::VARCHAR,
        CASE WHEN length(order_id) > 50 THEN 'order_id' WHEN length(payment_type) > 20 THEN 'payment_type' END
    FROM silver_payments
    UNION ALL
    SELECT 'fato_reviews', review_id, order_id,
        CASE WHEN length(review_id) > 50 THEN 'review_id' WHEN length(order_id) > 50 THEN 'order_id' END
    FROM fato_reviews
    UNION ALL
    SELECT DISTINCT 'fato_previsoes_logistica', order_id, NULL, 'order_id'
    FROM delay_features WHERE length(order_id) > 50
), too_long AS (
    SELECT * FROM measured WHERE column_name IS NOT NULL
), dependent AS (
    SELECT order_id, order_item_id, CASE
        WHEN product_id IN (SELECT first_key FROM too_long WHERE table_name = 'dim_produtos') THEN 'product_id'
        WHEN seller_id IN (SELECT first_key FROM too_long WHERE table_name = 'dim_vendedores') THEN 'seller_id'
        WHEN customer_id IN (SELECT first_key FROM too_long WHERE table_name = 'dim_clientes') THEN 'customer_id'
    END AS parent FROM published_sales
)
SELECT table_name, first_key, second_key, 'too_long' AS reason, column_name FROM too_long
UNION ALL
SELECT 'fato_vendas', order_id, order_item_id::VARCHAR, 'refused_parent', parent FROM dependent WHERE parent IS NOT NULL
