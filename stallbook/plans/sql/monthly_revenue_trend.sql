WITH months AS (
    SELECT year_month, (year_month || '-01')::DATE AS first_day, count(DISTINCT order_id) AS total_orders,
           sum(amount) AS revenue
    FROM $sales
    WHERE year_month <> ''
    GROUP BY ALL
)
SELECT m.year_month, m.total_orders, m.revenue::DOUBLE AS total_revenue,
       100 * (m.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS change_pct,
       (sum(m.revenue) OVER (ORDER BY m.year_month))::DOUBLE AS running_revenue
FROM months m
LEFT JOIN months earlier ON earlier.first_day = m.first_day - INTERVAL 1 MONTH
