-- A search starts only from accounts that share no person with a smaller one, so a large group is not walked by each.
WITH RECURSIVE spokes AS (
    SELECT DISTINCT customer_id AS account, min(customer_id) OVER (PARTITION BY customer_unique_id) AS hub
    FROM raw_customers
    WHERE customer_unique_id IS NOT NULL
), links (account, partner) AS (
    SELECT account, hub FROM spokes UNION SELECT hub, account FROM spokes
), reached (origin, account) AS (
    SELECT customer_id, customer_id FROM raw_customers ANTI JOIN spokes ON account = customer_id AND hub < account
    UNION
    SELECT origin, partner FROM reached JOIN links USING (account)
), grouped AS (
    SELECT account AS customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
), delivered AS (
    SELECT customer_id, count(*) AS orders FROM raw_orders WHERE order_status = 'delivered' GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_accounts,
       coalesce(sum(orders) OVER (PARTITION BY group_id), 0)::BIGINT AS group_orders
FROM grouped
LEFT JOIN delivered USING (customer_id)
