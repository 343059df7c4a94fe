-- Delivered orders with the person behind them.
SELECT *
FROM $silver_orders_clean
JOIN (SELECT customer_id, min(customer_unique_id) AS buyer FROM raw_customers GROUP BY ALL) USING (customer_id)
WHERE buyer IS NOT NULL
