WITH links (from_table, to_table, link) AS (
    VALUES ('raw_order_items', 'raw_orders', 'order'), ('raw_order_payments', 'raw_orders', 'order'),
           ('raw_order_reviews', 'raw_orders', 'order'), ('raw_orders', 'raw_order_items', 'order'),
           ('raw_orders', 'raw_order_payments', 'order'), ('raw_orders', 'raw_customers', 'customer'),
           ('raw_order_items', 'raw_products', 'product'), ('raw_order_items', 'raw_sellers', 'seller'),
           ('raw_products', 'raw_category_translation', 'category')
), cells (holder, link, id) AS (
    SELECT 'raw_orders', unnest(['order', 'customer']), unnest([order_id, customer_id]) FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', unnest(['order', 'product', 'seller']), unnest([order_id, product_id, seller_id])
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_products', unnest(['product', 'category']), unnest([product_id, product_category_name])
    FROM raw_products
    UNION ALL SELECT 'raw_order_payments', 'order', order_id FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', 'order', order_id FROM raw_order_reviews
    UNION ALL SELECT 'raw_customers', 'customer', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_sellers', 'seller', seller_id FROM raw_sellers
    UNION ALL SELECT 'raw_category_translation', 'category', product_category_name FROM raw_category_translation
)
SELECT from_table, to_table,
       count(here.holder) AS total_rows,
       count(here.holder) - count(here.id) AS null_rows,
       count(here.id) FILTER (there.id IS NULL) AS unmatched_rows,
       count(DISTINCT here.id) FILTER (there.id IS NULL) AS unmatched_keys
FROM links
LEFT JOIN cells here ON here.holder = from_table AND here.link = links.link
LEFT JOIN (SELECT DISTINCT * FROM cells) there
    ON there.holder = to_table AND there.link = links.link AND there.id = here.id
GROUP BY ALL
