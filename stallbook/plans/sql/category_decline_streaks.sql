WITH sold AS (SELECT * FROM $category_months),
calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM sold))::DATE
               AS first_day
    FROM (SELECT DISTINCT category FROM sold)
), compared AS (
    SELECT category, first_day, coalesce(revenue, 0) AS earned,
           lag(earned) OVER (PARTITION BY category ORDER BY first_day) AS earlier
    FROM calendar
    LEFT JOIN sold USING (category, first_day)
), runs AS (
    SELECT *, count(*) FILTER (earned >= earlier) OVER (PARTITION BY category ORDER BY first_day) AS run FROM compared
)
SELECT category AS product_category_name_english,
       strftime(min(first_day), '%Y-%m') AS first_month,
       strftime(max(first_day), '%Y-%m') AS last_month,
       count(*)::INT AS falling_months,
       arg_min(earlier, first_day)::DOUBLE AS revenue_before,
       arg_max(earned, first_day)::DOUBLE AS revenue_after
FROM runs
WHERE earned < earlier
GROUP BY category, run
HAVING count(*) >= 3
