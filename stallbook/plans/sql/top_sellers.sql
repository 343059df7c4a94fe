WITH sellers AS (
    SELECT *, sum(total_revenue::DECIMAL(18, 2)) OVER () AS everything FROM $gold_seller_metrics
)
SELECT (row_number() OVER (ORDER BY total_revenue DESC, seller_id))::INT AS revenue_rank,
       seller_id, seller_state, total_orders, total_revenue,
       100 * total_revenue / nullif(everything, 0) AS revenue_pct
FROM sellers
WHERE seller_id <> ''
QUALIFY revenue_rank <= 10
