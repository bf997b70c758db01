WITH counted AS (
    SELECT 'fato_vendas' AS table_name, count(*) AS row_count,
        count(COLUMNS(['order_id', 'order_item_id', 'product_id', 'seller_id', 'customer_id', 'horario_venda',
            'fk_data_venda']))
    FROM fato_vendas
    UNION ALL BY NAME
    SELECT 'fato_pagamentos' AS table_name, count(*) AS row_count, count(COLUMNS(['order_id', 'payment_sequential']))
        FROM fato_pagamentos
    UNION ALL BY NAME
    SELECT 'fato_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(['review_id', 'order_id']))
        FROM fato_reviews
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
