WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_status IS NOT NULL)
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT order_id, (row_number() OVER timeline)::INT AS period_number, order_status, changed_at AS valid_from,
       lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, update_id)
