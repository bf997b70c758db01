SELECT 'fato_vendas' AS table_name, count(*) AS row_count, (SELECT count(*) FROM sales_quarantine) AS rejected_rows,
    coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS amount
FROM published_sales
UNION ALL SELECT 'fato_pagamentos', count(*), 0, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) FROM fato_pagamentos
UNION ALL SELECT 'fato_reviews', count(*), 0, NULL FROM fato_reviews
UNION ALL SELECT 'dim_calendario', count(*), 0, NULL FROM calendar_days
UNION ALL SELECT 'dim_clientes', count(*), 0, NULL FROM dim_clientes
UNION ALL SELECT 'dim_produtos', count(*), 0, NULL FROM dim_produtos
UNION ALL SELECT 'dim_vendedores', count(*), 0, NULL FROM dim_vendedores
