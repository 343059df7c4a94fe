WITH placed AS (
    SELECT seller_id, review_score, date_trunc('week', answered_at)::DATE - unnest([0, 7, 14, 21]) AS period_start
    FROM $answered_reviews
    JOIN (SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL) USING (order_id)
)
SELECT seller_id, period_start, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews,
       avg(review_score) AS avg_score
FROM placed
GROUP BY ALL
HAVING low_reviews >= 2 AND 4 * low_reviews >= reviews
