WITH sold AS (
    SELECT DISTINCT seller_id, date_trunc('month', purchase_date) AS first_day
    FROM $seller_orders
    WHERE purchase_date IS NOT NULL
), calendar AS (
    SELECT seller_id,
           unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM sold)) AS first_day
    FROM (SELECT DISTINCT seller_id FROM sold)
), standing AS (
    SELECT first_day, sells IS NOT NULL AS active,
           lag(sells) OVER months IS NOT NULL AS was_active,
           count(sells) OVER months AS months_so_far
    FROM calendar
    LEFT JOIN (SELECT *, true AS sells FROM sold) USING (seller_id, first_day)
    WINDOW months AS (PARTITION BY seller_id ORDER BY first_day)
)
SELECT strftime(first_day, '%Y-%m') AS year_month,
       count(*) FILTER (active) AS active_sellers,
       count(*) FILTER (active AND months_so_far = 1) AS new_sellers,
       count(*) FILTER (active AND months_so_far > 1 AND NOT was_active) AS returned_sellers,
       count(*) FILTER (NOT active) AS lost_sellers
FROM standing
WHERE active OR was_active
GROUP BY first_day
