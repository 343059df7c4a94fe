SELECT coalesce(review_id, '') AS review_id,
       coalesce(order_id, '') AS order_id,
       coalesce(review_score::VARCHAR, '') AS review_score,
       review_comment_message,
       coalesce(strftime(moment, '%Y-%m-%d'), '') AS review_creation_date
FROM raw_order_reviews r
LEFT JOIN $readable_times ON text = r.review_creation_date
WHERE review_comment_message IS NOT NULL
