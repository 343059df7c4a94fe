SELECT year_month, product_category_name_english, customer_state, payment_type,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) FILTER (is_late) AS late_orders
FROM $sales
GROUP BY CUBE (year_month, product_category_name_english, customer_state, payment_type)
HAVING count(*) > 0
