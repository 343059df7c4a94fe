WITH marts (mart, orders, revenue) AS (
    SELECT 'revenue_metrics', total_orders, total_revenue FROM $gold_revenue_metrics
    UNION ALL SELECT 'customer_metrics', total_orders, total_spent FROM $gold_customer_metrics
    UNION ALL SELECT 'seller_metrics', total_orders, total_revenue FROM $gold_seller_metrics
    UNION ALL SELECT unnest(['revenue_metrics', 'customer_metrics', 'seller_metrics']), NULL, NULL
)
SELECT mart, count(orders) AS row_count, coalesce(sum(orders), 0)::BIGINT AS order_count,
       coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM marts
GROUP BY mart
