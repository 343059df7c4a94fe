SELECT year_month, product_category_name_english, customer_state, payment_type,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue,
       total_revenue / count(*) AS avg_order_value,
       avg(days_to_deliver) AS avg_delivery_days
FROM $sales
GROUP BY ALL
