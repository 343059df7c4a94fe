SELECT purchase_date, coalesce(p.product_category_name_english, '') AS product_category_name_english,
       count(*) AS item_rows, coalesce(sum(total_item_value::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM $silver_items_clean
JOIN $silver_orders_clean USING (order_id)
LEFT JOIN $silver_products_clean p USING (product_id)
WHERE purchase_date IS NOT NULL
GROUP BY ALL
