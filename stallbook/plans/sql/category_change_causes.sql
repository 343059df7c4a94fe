WITH months AS (
    SELECT category, year_month, sum(amount) AS revenue, count(DISTINCT order_id) AS orders,
           count(*) / orders AS basket, revenue / count(*) AS unit_value
    FROM $sales
    WHERE year_month <> ''
    GROUP BY category, year_month
)
SELECT m.category AS product_category_name_english, m.year_month,
       (m.revenue - earlier.revenue)::DOUBLE AS revenue_change,
       (m.orders - earlier.orders) * earlier.basket * earlier.unit_value AS orders_effect,
       m.orders * (m.basket - earlier.basket) * earlier.unit_value AS basket_effect,
       m.orders * m.basket * (m.unit_value - earlier.unit_value) AS price_effect
FROM months m
ASOF JOIN months earlier ON m.category = earlier.category AND m.year_month > earlier.year_month
