SELECT order_id, customer_id, order_status,
       bought::DATE AS purchase_date,
       strftime(bought, '%Y-%m') AS year_month,
       floor((epoch(arrived) - epoch(bought)) / 86400)::BIGINT AS days_to_deliver,
       coalesce(arrived > promised, false) AS is_late
FROM $timed_orders
WHERE order_status = 'delivered'
