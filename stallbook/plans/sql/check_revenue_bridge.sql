WITH items AS (
    SELECT coalesce(price, 0)::DECIMAL(18, 2) + coalesce(freight_value, 0)::DECIMAL(18, 2) AS worth,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN price IS NULL OR freight_value IS NULL THEN 'missing_amount' END AS loss,
           coalesce(places, 1) - 1 AS extra
    FROM raw_order_items i
    LEFT JOIN raw_orders o ON o.order_id = i.order_id
    LEFT JOIN (SELECT customer_id, count(*) AS places FROM $silver_customers_clean GROUP BY ALL) USING (customer_id)
), entries (line, direction, copies, worth) AS (
    SELECT 'source', 1, 1, worth FROM items
    UNION ALL SELECT loss, -1, 1, worth FROM items WHERE loss IS NOT NULL
    UNION ALL SELECT 'extra_places', 1, extra, worth FROM items WHERE loss IS NULL
    UNION ALL SELECT unnest(['source', 'unknown_order', 'not_delivered', 'missing_amount', 'extra_places']), 0, 0, 0
)
SELECT line, sum(copies)::BIGINT AS item_rows, sum(copies * worth)::DOUBLE AS amount FROM entries GROUP BY line
UNION ALL
SELECT 'silver', sum(direction * copies)::BIGINT, sum(direction * copies * worth)::DOUBLE FROM entries
