WITH orders AS (SELECT * FROM $buyer_orders WHERE purchase_date IS NOT NULL),
firsts AS (SELECT * FROM orders QUALIFY row_number() OVER (PARTITION BY buyer ORDER BY purchase_date, order_id) = 1)
SELECT f.is_late AS first_was_late,
       count(DISTINCT f.buyer) AS buyers,
       count(DISTINCT again.buyer) AS returned_buyers,
       returned_buyers / buyers AS return_rate
FROM firsts f
LEFT JOIN orders again ON again.buyer = f.buyer AND again.purchase_date - f.purchase_date BETWEEN 1 AND 180
WHERE (SELECT max(purchase_date) FROM orders) - f.purchase_date >= 180
GROUP BY f.is_late
