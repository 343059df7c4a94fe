WITH shipments AS (
    SELECT order_id, seller_id, bool_or(arrived > promised) AS late,
           (epoch(max(handed_over)) - epoch(max(moment))) / 3600 AS hours_over
    FROM $timed_orders
    JOIN raw_order_items USING (order_id)
    JOIN $readable_times ON text = shipping_limit_date
    WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND handed_over IS NOT NULL
    GROUP BY order_id, seller_id
)
SELECT seller_id,
       count(*) AS total_orders,
       count(*) FILTER (hours_over > 0) AS missed_orders,
       count(*) FILTER (late) AS late_orders,
       count(*) FILTER (hours_over > 0 AND late) AS missed_and_late,
       avg(hours_over) FILTER (hours_over > 0) AS avg_hours_over
FROM shipments
GROUP BY seller_id
