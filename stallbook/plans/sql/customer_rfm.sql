WITH buyers AS (
    SELECT buyer AS customer_unique_id,
           (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(DISTINCT order_id) AS total_orders,
           coalesce(sum(total_item_value::DECIMAL(18, 2)), 0)::DOUBLE AS total_spent
    FROM $buyer_orders
    LEFT JOIN $silver_items_clean USING (order_id)
    WHERE purchase_date IS NOT NULL
    GROUP BY buyer
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
