SELECT category, (year_month || '-01')::DATE AS first_day, sum(amount) AS revenue
FROM $sales
WHERE year_month <> ''
GROUP BY ALL
