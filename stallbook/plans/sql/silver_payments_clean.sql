SELECT order_id,
       first(payment_type ORDER BY payment_sequential NULLS LAST, payment_type)
           FILTER (payment_type IS NOT NULL) AS payment_type,
       max(payment_installments) AS payment_installments,
       coalesce(sum(payment_value::DECIMAL(18, 2)), 0)::DOUBLE AS payment_value
FROM raw_order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
