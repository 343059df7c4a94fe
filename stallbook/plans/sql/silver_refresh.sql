SELECT 'orders' AS stage, count(*) AS row_count FROM raw_orders WHERE order_status = 'delivered'
UNION ALL SELECT 'customers', count(*) FROM $silver_customers_clean
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'payments', count(DISTINCT order_id) FROM raw_order_payments
UNION ALL SELECT 'orders_enriched', count(*) FROM $silver_orders_enriched
UNION ALL SELECT 'reviews_clean', count(review_comment_message) FROM raw_order_reviews
