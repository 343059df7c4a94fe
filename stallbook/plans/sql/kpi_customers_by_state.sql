SELECT customer_state,
       count(DISTINCT (customer_id, customer_city)) AS total_customers,
       sum(amount)::DOUBLE AS total_revenue,
       total_revenue / total_customers AS avg_spent_per_customer
FROM $sales
GROUP BY customer_state
