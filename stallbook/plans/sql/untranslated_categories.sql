SELECT product_category_name,
       count(DISTINCT product_id) AS products,
       count(order_id) AS item_rows,
       coalesce(sum(total_item_value::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
LEFT JOIN (SELECT * FROM $silver_items_clean JOIN raw_orders USING (order_id) WHERE order_status = 'delivered')
    USING (product_id)
WHERE product_category_name_english IS NULL
GROUP BY product_category_name
