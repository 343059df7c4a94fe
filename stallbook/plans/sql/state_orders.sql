-- Delivered orders, once for each state of their account.
SELECT DISTINCT o.*, coalesce(customer_state, '') AS customer_state
FROM $silver_orders_clean o
LEFT JOIN raw_customers USING (customer_id)
