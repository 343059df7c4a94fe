WITH sold AS (SELECT * FROM $sales WHERE seller_id <> ''),
scores AS (
    SELECT seller_state, avg(review_score) AS avg_score
    FROM (SELECT DISTINCT seller_state, order_id FROM sold)
    JOIN $scored_reviews USING (order_id)
    GROUP BY seller_state
)
SELECT seller_state,
       count(DISTINCT seller_id) AS sellers,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) FILTER (is_late) / total_orders AS late_rate,
       avg_score,
       (rank() OVER (ORDER BY sum(amount) DESC))::INT AS revenue_rank
FROM sold
LEFT JOIN scores USING (seller_state)
GROUP BY seller_state, avg_score
