SELECT DISTINCT seller_id, purchase_date,
       count(*) OVER (PARTITION BY seller_id, purchase_date) AS day_orders,
       count(*) OVER recent AS orders_30d,
       count(*) FILTER (is_late) OVER recent AS late_30d,
       late_30d / orders_30d AS late_rate_30d
FROM $seller_orders
WHERE purchase_date IS NOT NULL
WINDOW recent AS (PARTITION BY seller_id ORDER BY purchase_date RANGE INTERVAL 29 DAYS PRECEDING)
