SELECT category AS product_category_name_english, year_month,
       (row_number() OVER (PARTITION BY category, year_month ORDER BY sum(amount) DESC, product_id))::INT
           AS revenue_rank,
       product_id, sum(amount)::DOUBLE AS revenue, count(*) AS units, count(DISTINCT order_id) AS total_orders
FROM $sales
WHERE product_id <> '' AND year_month <> ''
GROUP BY category, year_month, product_id
QUALIFY revenue_rank <= 3
