WITH arrivals AS (
    SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS lag_seconds
    FROM order_updates
)
SELECT date_trunc('hour', changed_at) AS hour_start, order_status, count(*) AS updates,
       count(*) FILTER (lag_seconds > 3600) AS late_updates, max(lag_seconds) AS max_lag_seconds
FROM arrivals
GROUP BY ALL
