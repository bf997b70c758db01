WITH years AS (
    SELECT year(horario_venda)::INT AS ano, product_category_name AS category,
        coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS revenue
    FROM fato_vendas
    JOIN dim_produtos USING (product_id)
    WHERE horario_venda IS NOT NULL
    GROUP BY ALL
), summed AS (
    SELECT *, sum(revenue) OVER (PARTITION BY ano ORDER BY revenue DESC, category) AS so_far,
        sum(revenue) OVER (PARTITION BY ano) AS total
    FROM years
)
SELECT s.ano, s.category, s.revenue,
    CASE WHEN so_far <= total * 0.80 THEN 'A' WHEN so_far <= total * 0.95 THEN 'B' ELSE 'C' END AS abc_class,
    p.revenue AS previous_revenue, CASE WHEN p.revenue > 0 THEN s.revenue / p.revenue END AS growth_factor
FROM summed s
LEFT JOIN years p ON p.category = s.category AND p.ano = s.ano - 1
