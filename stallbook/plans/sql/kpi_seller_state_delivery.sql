SELECT seller_state,
       sum(total_orders)::BIGINT AS total_orders,
       sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       round(favg(avg_delivery_days)::DECIMAL(24, 10), 2)::DOUBLE AS avg_delivery_days
FROM $gold_seller_metrics
GROUP BY seller_state
