WITH categories AS (
    SELECT product_category_name AS category, coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS revenue
    FROM silver_order_items
    LEFT JOIN dim_produtos USING (product_id)
    GROUP BY category
)
SELECT category, (row_number() OVER ranking)::INT AS position, revenue,
    revenue / nullif(sum(revenue) OVER (), 0) AS share,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM categories
WINDOW ranking AS (ORDER BY revenue DESC, category NULLS LAST)
