WITH keyed (table_name, parts, content) AS (
    SELECT 'raw_orders', [order_id], to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', [order_id, order_item_id::VARCHAR], to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_order_payments', [order_id, payment_sequential::VARCHAR], to_json(t) FROM raw_order_payments t
    UNION ALL SELECT 'raw_order_reviews', [review_id], to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'raw_customers', [customer_id], to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', [product_id], to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_sellers', [seller_id], to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_category_translation', [product_category_name], to_json(t) FROM raw_category_translation t
), per_key AS (
    SELECT table_name, list_count(parts) = len(parts) AS complete, count(*) AS copies,
           count(DISTINCT content) AS versions
    FROM keyed
    GROUP BY table_name, parts
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND copies > 1) AS repeated_keys,
       count(*) FILTER (complete AND versions > 1) AS conflicting_keys
FROM (SELECT DISTINCT 'raw_' || source_table AS table_name FROM $delivered_files)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
