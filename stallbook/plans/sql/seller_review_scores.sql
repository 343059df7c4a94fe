SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_score, avg((review_score <= 2)::INT) AS low_score_rate
FROM $seller_orders
JOIN $scored_reviews USING (order_id)
GROUP BY seller_id
