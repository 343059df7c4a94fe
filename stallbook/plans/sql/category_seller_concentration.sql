WITH sellers AS (
    SELECT category, seller_id, sum(amount) AS earned,
           sum(sum(amount)) OVER (PARTITION BY category) AS total,
           sum(sum(amount)) OVER ranking AS so_far,
           row_number() OVER ranking AS place
    FROM $sales
    WHERE seller_id <> ''
    GROUP BY category, seller_id
    HAVING sum(amount) > 0
    WINDOW ranking AS (PARTITION BY category ORDER BY sum(amount) DESC, seller_id)
)
SELECT category AS product_category_name_english,
       count(*) AS sellers,
       sum(earned)::DOUBLE AS revenue,
       arg_min(seller_id, place) AS top_seller_id,
       max(earned / total) AS top_share,
       sum((earned / total) ** 2) AS concentration,
       min(place) FILTER (so_far >= 0.8 * total) AS sellers_for_80pct
FROM sellers
GROUP BY category
