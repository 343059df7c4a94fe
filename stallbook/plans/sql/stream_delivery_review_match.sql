SELECT update_id, review_id, review_score, answered_at, order_id, arrival.moment AS delivered_at,
       coalesce(arrival.moment > promise.moment, false) AS is_late
FROM (SELECT DISTINCT * FROM order_updates WHERE order_status = 'delivered')
JOIN $readable_times arrival ON arrival.text = order_delivered_customer_date
LEFT JOIN $readable_times promise ON promise.text = order_estimated_delivery_date
JOIN $answered_reviews USING (order_id)
WHERE answered_at BETWEEN arrival.moment AND arrival.moment + INTERVAL 14 DAYS
