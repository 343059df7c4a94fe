WITH medians AS (
    SELECT product_id, median(price::DECIMAL(18, 3)) AS middle
    FROM raw_order_items
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT order_id, order_item_id, product_id, price, freight_value, middle::DOUBLE AS median_price,
       CASE WHEN price IS NULL OR freight_value IS NULL THEN 'missing_amount'
            WHEN price <= 0 OR freight_value < 0 THEN 'impossible_amount'
            WHEN price::DECIMAL(18, 2) > 10 * middle THEN 'price_outlier' END AS problem
FROM raw_order_items
LEFT JOIN medians USING (product_id)
WHERE problem IS NOT NULL
