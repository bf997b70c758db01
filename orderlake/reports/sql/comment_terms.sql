WITH opinions AS (
    SELECT review_score <= 2 AS is_unhappy,
        strip_accents(replace(translate(lower(review_comment_message), 'ªº¹²³´¨¸¯' || chr(160), 'ao123     '), 'ﬁ',
            'fi')) AS message
    FROM ratings
    WHERE has_comment = 1 AND review_score <> 3
), terms AS (
    SELECT term, count(*) FILTER (is_unhappy) AS u, count(*) FILTER (NOT is_unhappy) AS h
    FROM (
        SELECT is_unhappy,
            unnest(list_distinct(regexp_split_to_array(regexp_replace(message, '[^\x00-\x7f]', '', 'g'), '[^a-z]')))
                AS term
        FROM opinions
    )
    WHERE length(term) >= 3
    GROUP BY term
    HAVING count(*) >= 5
)
SELECT term, u AS unhappy_reviews, h AS happy_reviews,
    ((u + 1) / ((SELECT count(*) FROM opinions WHERE is_unhappy) - u + 1))
        / ((h + 1) / ((SELECT count(*) FROM opinions WHERE NOT is_unhappy) - h + 1)) AS odds_ratio
FROM terms
