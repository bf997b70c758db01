WITH pairs AS (
    SELECT customer_state, delay_diff_days AS delay, review_score AS score
    FROM ratings
    JOIN deliveries USING (order_id)
    WHERE delay_diff_days IS NOT NULL AND regiao <> 'Outros'
)
SELECT 'review' AS level, count(*) AS points, nullif(corr(delay, score), 'NaN'::DOUBLE) AS correlation FROM pairs
UNION ALL
SELECT 'state', count(*), nullif(corr(delay, score), 'NaN'::DOUBLE)
FROM (SELECT avg(delay) AS delay, avg(score) AS score FROM pairs GROUP BY customer_state)
