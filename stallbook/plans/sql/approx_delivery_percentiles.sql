WITH measured AS (
    SELECT customer_state, year_month, count(*) AS measured_orders,
           list(days_to_deliver ORDER BY days_to_deliver) AS sorted_days
    FROM $state_orders
    WHERE days_to_deliver IS NOT NULL
    GROUP BY customer_state, ROLLUP (year_month)
)
SELECT * EXCLUDE sorted_days,
       sorted_days[ceil(50 * measured_orders / 100)::BIGINT] AS p50_days,
       sorted_days[ceil(90 * measured_orders / 100)::BIGINT] AS p90_days,
       sorted_days[ceil(99 * measured_orders / 100)::BIGINT] AS p99_days
FROM measured
