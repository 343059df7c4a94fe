SELECT strftime(bought, '%Y-%m') AS year_month,
       count(*) AS placed_orders,
       count(*) FILTER (order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS lost_orders,
       avg(epoch(approved) - epoch(bought)) FILTER (approved >= bought) / 3600 AS approval_hours,
       avg(epoch(handed_over) - epoch(approved)) FILTER (handed_over >= approved) / 3600 AS handling_hours,
       avg(epoch(arrived) - epoch(handed_over)) FILTER (arrived >= handed_over) / 3600 AS transport_hours
FROM $timed_orders
WHERE bought IS NOT NULL
GROUP BY ALL
