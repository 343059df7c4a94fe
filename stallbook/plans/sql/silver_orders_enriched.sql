SELECT coalesce(order_id, '') AS order_id,
       coalesce(customer_id, '') AS customer_id,
       order_status,
       purchase_date,
       coalesce(year_month, '') AS year_month,
       coalesce(days_to_deliver, 0) AS days_to_deliver,
       is_late,
       coalesce(customer_city, '') AS customer_city,
       coalesce(customer_state, '') AS customer_state,
       coalesce(product_id, '') AS product_id,
       coalesce(seller_id, '') AS seller_id,
       coalesce(price, 0) AS price,
       coalesce(freight_value, 0) AS freight_value,
       coalesce(total_item_value, 0) AS total_item_value,
       coalesce(product_category_name_english, '') AS product_category_name_english,
       coalesce(seller_city, '') AS seller_city,
       coalesce(seller_state, '') AS seller_state,
       coalesce(payment_type, '') AS payment_type,
       coalesce(payment_installments, 0) AS payment_installments,
       coalesce(payment_value, 0) AS payment_value
FROM $silver_orders_clean
LEFT JOIN $silver_customers_clean USING (customer_id)
LEFT JOIN $silver_items_clean USING (order_id)
LEFT JOIN $silver_products_clean USING (product_id)
LEFT JOIN $silver_sellers_clean USING (seller_id)
LEFT JOIN $silver_payments_clean USING (order_id)
