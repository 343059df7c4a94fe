WITH lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM raw_order_items
    JOIN raw_orders USING (order_id)
    WHERE order_status = 'delivered' AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       (SELECT count(DISTINCT order_id) FROM lines) * count(*) / (a.orders * b.orders) AS lift
FROM lines a
JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
