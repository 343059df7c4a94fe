SELECT count(*) AS total_buyers,
       count(*) FILTER (orders > 1) AS repeat_buyers,
       coalesce(sum(orders) FILTER (orders > 1), 0)::BIGINT AS repeat_orders,
       round(10000 * repeat_buyers / nullif(total_buyers, 0)) / 100 AS repeat_buyer_pct
FROM (SELECT buyer, count(*) AS orders FROM $buyer_orders GROUP BY buyer)
