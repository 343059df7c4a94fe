WITH merged AS MATERIALIZED (SELECT * FROM $orders_upsert)
SELECT * FROM (WITH raw_orders AS (SELECT * FROM merged) SELECT * FROM $gold_customer_metrics)
