SELECT moment::DATE AS purchase_date, order_status, count(*) AS orders
FROM $latest_updates
LEFT JOIN $readable_times ON text = order_purchase_timestamp
GROUP BY ALL
