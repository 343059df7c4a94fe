SELECT product_category_name_english,
       sum(amount)::DOUBLE AS category_revenue,
       (sum(sum(amount)) OVER ())::DOUBLE AS grand_total,
       round(sum(amount * 1000000) / nullif(sum(sum(amount * 100)) OVER (), 0)) / 100 AS revenue_pct
FROM $sales
GROUP BY product_category_name_english
ORDER BY category_revenue DESC, product_category_name_english
LIMIT 10
