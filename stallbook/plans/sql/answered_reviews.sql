SELECT DISTINCT review_id, order_id, review_score, moment AS answered_at
FROM raw_order_reviews
JOIN $readable_times ON text = review_answer_timestamp
WHERE review_score BETWEEN 1 AND 5
