SELECT DISTINCT review_id, order_id, review_score FROM raw_order_reviews WHERE review_score BETWEEN 1 AND 5
