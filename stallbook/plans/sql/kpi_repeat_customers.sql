SELECT count(*) FILTER (total_orders > 1) AS repeat_count,
       count(*) AS total_count,
       round(10000 * repeat_count / nullif(total_count, 0)) / 100 AS repeat_customer_pct
FROM $gold_customer_metrics
