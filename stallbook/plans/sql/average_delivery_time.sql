SELECT if(grouping(o.year_month) = 1, 'all', o.year_month) AS year_month,
       count(*) AS delivered_orders,
       count(days_to_deliver) AS measured_orders,
       avg(days_to_deliver) AS avg_delivery_days,
       avg(is_late::INT) AS late_rate
FROM $silver_orders_clean o
GROUP BY ROLLUP (o.year_month)
HAVING o.year_month IS NOT NULL OR grouping(o.year_month) = 1
