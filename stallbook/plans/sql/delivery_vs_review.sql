SELECT review_score, count(*) AS reviews, avg(days_to_deliver) AS avg_delivery_days, avg(is_late::INT) AS late_rate
FROM $scored_reviews
JOIN $silver_orders_clean USING (order_id)
GROUP BY review_score
