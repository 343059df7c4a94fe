SELECT (row_number() OVER (ORDER BY total_spent DESC, customer_id, customer_state, customer_city))::INT AS spend_rank,
       customer_id, customer_state, customer_city, total_orders, total_spent
FROM $gold_customer_metrics
WHERE customer_id <> ''
QUALIFY spend_rank <= 10
