WITH states AS (
    SELECT customer_state, count(*) AS total_orders, avg(is_late::INT) AS late_rate,
           avg(days_to_deliver) AS avg_delivery_days,
           list(days_to_deliver ORDER BY days_to_deliver) FILTER (days_to_deliver IS NOT NULL) AS sorted_days
    FROM $state_orders
    GROUP BY customer_state
)
SELECT * EXCLUDE sorted_days,
       sorted_days[ceil(len(sorted_days) / 2)::BIGINT] AS median_days,
       sorted_days[ceil(9 * len(sorted_days) / 10)::BIGINT] AS p90_days
FROM states
