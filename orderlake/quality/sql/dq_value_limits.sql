SELECT 'dim_clientes' AS table_name, 'city_final' AS column_name, count(city_final) AS checked,
    count(*) FILTER (length(city_final) > 100) AS violations
FROM dim_clientes
UNION ALL SELECT 'dim_clientes', 'customer_state', count(customer_state), count(*) FILTER (length(customer_state) > 2)
    FROM dim_clientes
UNION ALL SELECT 'dim_clientes', 'location_full', count(location_full), count(*) FILTER (length(location_full) > 255)
    FROM dim_clientes
UNION ALL SELECT 'dim_produtos', 'product_id', count(product_id), count(*) FILTER (length(product_id) > 50)
    FROM dim_produtos
UNION ALL SELECT 'dim_produtos', 'product_category_name', count(*),
    count(*) FILTER (length(product_category_name) > 100) FROM dim_produtos
UNION ALL SELECT 'dim_vendedores', 'city_final', count(city_final), count(*) FILTER (length(city_final) > 100)
    FROM dim_vendedores
UNION ALL SELECT 'dim_vendedores', 'seller_state', count(seller_state), count(*) FILTER (length(seller_state) > 2)
    FROM dim_vendedores
UNION ALL SELECT 'dim_vendedores', 'location_full', count(location_full), count(*) FILTER (length(location_full) > 255)
    FROM dim_vendedores
UNION ALL SELECT 'fato_pagamentos', 'payment_type', count(payment_type), count(*) FILTER (length(payment_type) > 20)
    FROM fato_pagamentos
UNION ALL SELECT 'fato_vendas', 'order_status', count(order_status), count(*) FILTER (length(order_status) > 20)
    FROM fato_vendas
UNION ALL SELECT 'fato_vendas', 'total_value', count(total_value), count(*) FILTER (abs(total_value) >= 100000000)
    FROM silver_order_items
UNION ALL SELECT 'fato_reviews', 'review_score', count(review_score), count(*) FILTER (review_score NOT BETWEEN 1 AND 5)
    FROM fato_reviews
