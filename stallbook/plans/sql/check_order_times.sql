SELECT order_id, 'unreadable_time' AS problem, order_status
FROM $timed_orders
WHERE list_count([bought, approved, handed_over, arrived, promised])
    < list_count([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                  order_delivered_customer_date, order_estimated_delivery_date])
UNION ALL
SELECT order_id, 'no_purchase_time', order_status FROM raw_orders WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, 'no_delivery_time', order_status
FROM raw_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'out_of_order', order_status
FROM (SELECT *, [step FOR step IN [bought, approved, handed_over, arrived] IF step IS NOT NULL] AS steps
      FROM $timed_orders)
WHERE steps <> list_sort(steps)
