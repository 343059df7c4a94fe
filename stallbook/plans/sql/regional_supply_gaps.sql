WITH shipments AS (
    SELECT DISTINCT order_id, seller_id, category, customer_state, seller_state <> customer_state AS imported,
           o.days_to_deliver AS days
    FROM $sales
    JOIN $silver_orders_clean o USING (order_id)
    WHERE seller_state <> '' AND customer_state <> '' AND o.days_to_deliver IS NOT NULL
)
SELECT customer_state, category AS product_category_name_english,
       count(*) AS shipments,
       avg(imported::INT) AS imported_share,
       avg(days) FILTER (imported) AS avg_imported_days,
       sum(days - (SELECT avg(days) FROM shipments WHERE NOT imported)) FILTER (imported) AS days_to_save
FROM shipments
GROUP BY customer_state, category
HAVING bool_or(imported)
