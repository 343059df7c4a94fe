SELECT seller_id, seller_state, total_revenue, avg_delivery_days, total_orders
FROM $gold_seller_metrics
QUALIFY total_revenue::DECIMAL(18, 2) * count(*) OVER () > sum(total_revenue::DECIMAL(18, 2)) OVER ()
    AND avg_delivery_days > favg(avg_delivery_days) OVER ()
