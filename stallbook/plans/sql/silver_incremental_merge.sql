WITH merged AS MATERIALIZED (SELECT * FROM $orders_upsert),
earlier AS (SELECT * FROM $sales),
later AS (WITH raw_orders AS (SELECT * FROM merged) SELECT * FROM $sales),
differing AS ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)),
orders AS (
    SELECT order_id, count(*) FILTER (side = -1) AS rows_before, count(*) FILTER (side = 1) AS rows_after,
           sum(side * amount)::DOUBLE AS revenue_change
    FROM (SELECT *, -1 AS side FROM earlier UNION ALL SELECT *, 1 FROM later)
    WHERE order_id IN (SELECT order_id FROM differing)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_after = 0 THEN 'delete' ELSE 'update' END AS change_type,
       rows_before, rows_after, revenue_change
FROM orders
