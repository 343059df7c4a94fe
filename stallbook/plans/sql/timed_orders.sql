-- All orders with their five times as timestamps.
SELECT o.*, b.moment AS bought, a.moment AS approved, h.moment AS handed_over, d.moment AS arrived, p.moment AS promised
FROM raw_orders o
LEFT JOIN $readable_times b ON b.text = order_purchase_timestamp
LEFT JOIN $readable_times a ON a.text = order_approved_at
LEFT JOIN $readable_times h ON h.text = order_delivered_carrier_date
LEFT JOIN $readable_times d ON d.text = order_delivered_customer_date
LEFT JOIN $readable_times p ON p.text = order_estimated_delivery_date
