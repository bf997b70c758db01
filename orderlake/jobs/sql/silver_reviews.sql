WITH cleaned AS (
    SELECT * REPLACE (nullif(nullif(translate(review_comment_message, chr(10) || chr(13), '  '), 'nan'), 'None')
        AS review_comment_message)
    FROM shop_order_reviews
)
SELECT *, (review_comment_message IS NOT NULL)::INT AS has_comment FROM cleaned
