-- Delivered orders, once for each of their sellers.
SELECT DISTINCT o.*, seller_id
FROM $silver_orders_clean o
JOIN raw_order_items USING (order_id)
WHERE seller_id IS NOT NULL
