WITH contents (table_name, content) AS (
    SELECT 'raw_orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_order_payments', to_json(t) FROM raw_order_payments t
    UNION ALL SELECT 'raw_order_reviews', to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_category_translation', to_json(t) FROM raw_category_translation t
), cells AS (
    SELECT table_name, column_name, data_type, content, content ->> column_name AS text
    FROM information_schema.columns
    LEFT JOIN contents USING (table_name)
    WHERE starts_with(table_name, 'raw_')
)
SELECT table_name, column_name,
       count(content) AS total_rows,
       count(content) - count(text) AS null_rows,
       if(data_type = 'DOUBLE', count(DISTINCT try_cast(text AS DOUBLE)), count(DISTINCT text)) AS distinct_values,
       if(data_type = 'VARCHAR', max(length(text)), NULL)::INT AS max_length
FROM cells
GROUP BY table_name, column_name, data_type
