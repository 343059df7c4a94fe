WITH bought AS (
    SELECT year_month, buyer, coalesce(total_item_value, 0)::DECIMAL(18, 2) AS amount,
           year_month = min(year_month) OVER (PARTITION BY buyer) AS is_new
    FROM $buyer_orders
    LEFT JOIN $silver_items_clean USING (order_id)
    WHERE year_month IS NOT NULL
)
SELECT year_month,
       count(DISTINCT buyer) FILTER (is_new) AS new_buyers,
       count(DISTINCT buyer) FILTER (NOT is_new) AS returning_buyers,
       sum(if(is_new, amount, 0))::DOUBLE AS new_revenue,
       sum(if(is_new, 0, amount))::DOUBLE AS returning_revenue,
       100 * returning_revenue / nullif(sum(amount), 0) AS returning_pct
FROM bought
GROUP BY year_month
