WITH months AS (SELECT * FROM $category_months)
SELECT m.category AS product_category_name_english,
       strftime(m.first_day, '%Y-%m') AS year_month,
       m.revenue::DOUBLE AS monthly_revenue,
       earlier.revenue::DOUBLE AS prior_year_revenue,
       100 * (m.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS change_pct,
       (SELECT sum(t.revenue) FROM months t
        WHERE t.category = m.category AND date_diff('month', t.first_day, m.first_day) BETWEEN 0 AND 11
       )::DOUBLE AS trailing_12m_revenue
FROM months m
LEFT JOIN months earlier ON earlier.category = m.category AND earlier.first_day = m.first_day - INTERVAL 1 YEAR
