WITH mentions AS (
    SELECT DISTINCT review_id, review_score, review_comment_message,
           unnest(regexp_split_to_array(lower(review_comment_message), '[^\p{L}\p{M}]+')) AS word
    FROM raw_order_reviews
    WHERE review_score BETWEEN 1 AND 5
)
SELECT word, count(*) AS comments, count(*) FILTER (review_score <= 2) AS low_comments, avg(review_score) AS avg_score
FROM mentions
WHERE word <> ''
GROUP BY word
HAVING count(*) >= 5
