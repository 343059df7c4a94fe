SELECT order_id, order_status, moment AS promised_at, changed_at AS last_changed_at,
       (epoch_us(clock) - epoch_us(moment)) // 86400000000 AS days_overdue
FROM (SELECT *, max(changed_at) OVER () AS clock FROM $latest_updates)
JOIN $readable_times ON text = order_estimated_delivery_date
WHERE order_status IN ('created', 'approved', 'shipped') AND moment < clock
