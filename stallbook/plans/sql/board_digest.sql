WITH ranked (question, row_rank, entity, detail, metrics, figures) AS (
    SELECT 1, row_number() OVER (ORDER BY revenue_change, product_category_name_english, year_month),
           product_category_name_english, year_month,
           ['monthly_revenue', 'prev_month_revenue', 'revenue_change'],
           [monthly_revenue, prev_month_revenue, revenue_change]
    FROM $kpi_declining_categories
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY total_customers DESC, customer_state), customer_state, NULL,
           ['total_customers', 'total_revenue', 'avg_spent_per_customer'],
           [total_customers, total_revenue, avg_spent_per_customer]
    FROM $kpi_customers_by_state
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY total_revenue DESC, seller_id), seller_id, seller_state,
           ['total_revenue', 'avg_delivery_days', 'total_orders'], [total_revenue, avg_delivery_days, total_orders]
    FROM $kpi_slow_high_revenue_sellers
    UNION ALL
    SELECT 4, row_number() OVER (ORDER BY category_revenue DESC, product_category_name_english),
           product_category_name_english, NULL, ['category_revenue', 'revenue_pct'], [category_revenue, revenue_pct]
    FROM $kpi_category_share
    UNION ALL
    SELECT 5, row_number() OVER (ORDER BY avg_delivery_days DESC, seller_state), seller_state, NULL,
           ['total_orders', 'avg_delivery_days'], [total_orders, avg_delivery_days]
    FROM $kpi_seller_state_delivery
)
SELECT question, row_rank::INT AS row_rank, unnest(metrics) AS metric, entity, detail, unnest(figures) AS metric_value
FROM ranked
WHERE row_rank <= 10
