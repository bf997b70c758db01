SELECT review_score::INT AS review_score, count(review_id) AS review_count, count(review_comment_message) AS commented,
    review_count / nullif((SELECT count(*) FROM ratings), 0) AS share,
    (SELECT avg(review_score) FROM ratings) AS overall_average
FROM range(1, 6) scale(review_score)
LEFT JOIN ratings USING (review_score)
GROUP BY 1
