SELECT * EXCLUDE (update_id, changed_at, received_at), update_id AS last_update_id FROM $latest_updates
UNION ALL BY NAME
SELECT * FROM raw_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
