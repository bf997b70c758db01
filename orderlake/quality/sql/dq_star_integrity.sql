SELECT 'dim_calendario' AS table_name, 'primary key' AS rule, count(*) - count(DISTINCT id_data) AS refused_rows
FROM calendar_days
UNION ALL SELECT 'dim_clientes', 'primary key', count(*) - count(DISTINCT customer_id) FROM dim_clientes
UNION ALL SELECT 'dim_produtos', 'primary key', count(*) - count(DISTINCT product_id) FROM dim_produtos
UNION ALL SELECT 'dim_vendedores', 'primary key', count(*) - count(DISTINCT seller_id) FROM dim_vendedores
UNION ALL SELECT 'fato_vendas', 'primary key', count(*) - count(DISTINCT (order_id, order_item_id)) FROM fato_vendas
UNION ALL SELECT 'fato_pagamentos', 'primary key', count(*) - count(DISTINCT (order_id, payment_sequential))
    FROM fato_pagamentos
UNION ALL SELECT 'fato_reviews', 'primary key', count(*) - count(DISTINCT (review_id, order_id)) FROM fato_reviews
UNION ALL SELECT 'fato_vendas', 'references dim_calendario', count(fk_data_venda)
    FROM fato_vendas ANTI JOIN calendar_days ON id_data = fk_data_venda
UNION ALL SELECT 'fato_vendas', 'references dim_produtos', count(product_id)
    FROM fato_vendas ANTI JOIN dim_produtos USING (product_id)
UNION ALL SELECT 'fato_vendas', 'references dim_vendedores', count(seller_id)
    FROM fato_vendas ANTI JOIN dim_vendedores USING (seller_id)
UNION ALL SELECT 'fato_vendas', 'references dim_clientes', count(customer_id)
    FROM fato_vendas ANTI JOIN dim_clientes USING (customer_id)
