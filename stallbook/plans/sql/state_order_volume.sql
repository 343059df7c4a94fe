SELECT customer_state,
       count(*) AS total_orders,
       100 * count(*) / (SELECT count(*) FROM raw_orders WHERE order_status = 'delivered') AS order_pct,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank
FROM $state_orders
GROUP BY customer_state
