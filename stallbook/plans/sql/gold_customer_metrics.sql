SELECT customer_id, customer_state, customer_city,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS total_spent,
       total_spent / count(*) AS avg_order_value,
       min(purchase_date) AS first_order_date,
       max(purchase_date) AS last_order_date
FROM $sales
GROUP BY ALL
