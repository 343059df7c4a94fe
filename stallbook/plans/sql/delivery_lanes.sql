WITH shipments AS (
    SELECT seller_state, customer_state, order_id,
           sum(price::DECIMAL(18, 2)) AS goods, sum(freight_value::DECIMAL(18, 2)) AS freight
    FROM $sales
    WHERE seller_state <> '' AND customer_state <> ''
    GROUP BY ALL
)
SELECT seller_state, customer_state, count(*) AS total_orders, avg(days_to_deliver) AS avg_delivery_days,
       avg(is_late::INT) AS late_rate, sum(freight) / nullif(sum(goods + freight), 0) AS freight_share
FROM shipments
JOIN $silver_orders_clean USING (order_id)
GROUP BY ALL
