WITH orders AS (
    SELECT buyer, purchase_date, date_trunc('month', min(purchase_date) OVER (PARTITION BY buyer)) AS cohort
    FROM $buyer_orders
    WHERE year_month IS NOT NULL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, purchase_date)::INT AS months_since,
       count(DISTINCT buyer) AS active_buyers,
       cohort_size,
       active_buyers / cohort_size AS retention
FROM orders
JOIN (SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM orders GROUP BY cohort) USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
