WITH months AS (SELECT category, year_month, sum(amount) AS revenue FROM $sales GROUP BY ALL)
SELECT later.category AS product_category_name_english, later.year_month,
       later.revenue::DOUBLE AS monthly_revenue,
       earlier.revenue::DOUBLE AS prev_month_revenue,
       (later.revenue - earlier.revenue)::DOUBLE AS revenue_change
FROM months later
ASOF JOIN months earlier ON later.category = earlier.category AND later.year_month > earlier.year_month
WHERE later.revenue < earlier.revenue
