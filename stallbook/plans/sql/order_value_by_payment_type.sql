SELECT payment_type, count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS total_revenue,
       total_revenue / total_orders AS avg_order_value
FROM $sales
GROUP BY payment_type
