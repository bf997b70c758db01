SELECT is_delayed, count(*) AS review_count, count(DISTINCT order_id) AS order_count,
    avg(review_score) AS average_score,
    avg((review_score <= 2)::INT) AS unhappy_share
FROM ratings
JOIN deliveries USING (order_id)
GROUP BY is_delayed
