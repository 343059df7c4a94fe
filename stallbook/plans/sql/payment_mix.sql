WITH types AS (
    SELECT coalesce(payment_type, '') AS kind, count(*) AS orders, sum(payment_value::DECIMAL(18, 2)) AS paid,
           avg(payment_installments) AS avg_installments
    FROM $silver_payments_clean
    GROUP BY ALL
)
SELECT kind AS payment_type, orders AS total_orders, paid::DOUBLE AS total_value,
       100 * orders / sum(orders) OVER () AS order_pct,
       100 * paid / nullif(sum(paid) OVER (), 0) AS value_pct,
       avg_installments
FROM types
