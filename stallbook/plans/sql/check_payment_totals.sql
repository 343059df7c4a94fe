WITH billed AS (
    SELECT order_id, sum(coalesce(price, 0)::DECIMAL(18, 2) + coalesce(freight_value, 0)::DECIMAL(18, 2)) AS due
    FROM raw_order_items
    GROUP BY order_id
)
SELECT order_id,
       coalesce(due, 0)::DOUBLE AS items_value,
       coalesce(payment_value, 0) AS paid_value,
       (paid_value::DECIMAL(18, 2) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN payment_value IS NULL THEN 'no_payment' WHEN due IS NULL THEN 'no_items'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS problem
FROM raw_orders
LEFT JOIN billed USING (order_id)
LEFT JOIN $silver_payments_clean USING (order_id)
WHERE order_status = 'delivered' AND abs(difference) > 0.015
