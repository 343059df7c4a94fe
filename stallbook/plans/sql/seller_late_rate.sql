SELECT seller_id, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders, avg(is_late::INT) AS late_rate
FROM $seller_orders
GROUP BY seller_id
