WITH mentions (kind, spelling, side) AS (
    SELECT unnest(['city', 'state']), unnest([customer_city, customer_state]), 'customer' FROM raw_customers
    UNION ALL SELECT unnest(['city', 'state']), unnest([seller_city, seller_state]), 'seller' FROM raw_sellers
), named AS (
    SELECT *, regexp_replace(
        strip_accents(lower(regexp_replace(spelling, '(?s)([\p{L}\p{N}].*?)([/,(]|\s-\s).*', '\1'))),
        '[^\p{L}\p{N}]', '', 'g') AS place
    FROM mentions
)
SELECT kind, spelling,
       first(spelling) OVER (PARTITION BY kind, place ORDER BY count(*) DESC, spelling) AS usual_spelling,
       count(*) FILTER (side = 'customer') AS customer_rows,
       count(*) FILTER (side = 'seller') AS seller_rows
FROM named
WHERE place <> ''
GROUP BY kind, place, spelling
QUALIFY spelling <> usual_spelling
