SELECT row_number() OVER (ORDER BY sum(review_score) / count(*), count(*) DESC, category)::INT AS position, category,
    count(*) AS review_count, avg(review_score) AS average_score, avg((review_score <= 2)::INT) AS unhappy_share
FROM (SELECT DISTINCT order_id, product_category_name AS category
    FROM shop_order_items JOIN dim_produtos USING (product_id))
JOIN ratings USING (order_id)
GROUP BY category
HAVING count(*) >= 10
QUALIFY position <= 10
