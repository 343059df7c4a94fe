WITH orders AS (
    SELECT bought::DATE AS bought, arrived::DATE AS arrived, promised::DATE AS promised
    FROM $timed_orders
    WHERE bought IS NOT NULL
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND (order_status IS DISTINCT FROM 'delivered' OR arrived IS NOT NULL)
), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_date FROM orders
)
SELECT calendar_date,
       count(*) FILTER (bought = calendar_date) AS placed_orders,
       count(*) FILTER (arrived IS NULL OR arrived > calendar_date) AS open_orders,
       count(*) FILTER ((arrived IS NULL OR arrived > calendar_date) AND promised <= calendar_date) AS overdue_orders
FROM calendar
JOIN orders ON bought <= calendar_date
GROUP BY calendar_date
