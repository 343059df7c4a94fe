-- Every time text in the tables that is a real 'YYYY-MM-DD HH:MM:SS', with its value.
WITH texts AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM raw_orders
    UNION SELECT unnest([order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date])
    FROM order_updates
    UNION SELECT unnest([review_creation_date, review_answer_timestamp]) FROM raw_order_reviews
    UNION SELECT shipping_limit_date FROM raw_order_items
)
SELECT text, try_cast(text AS TIMESTAMP) AS moment
FROM texts
WHERE text >= '0001' AND length(text) = 19 AND strftime(moment, '%Y-%m-%d %H:%M:%S') = text
