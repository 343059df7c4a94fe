WITH products AS (
    SELECT product_id, sum(amount) AS earned, sum(sum(amount)) OVER () AS total,
           sum(sum(amount)) OVER ranking AS so_far, row_number() OVER ranking AS revenue_rank
    FROM $sales
    WHERE product_id <> ''
    GROUP BY product_id
    HAVING sum(amount) > 0
    WINDOW ranking AS (ORDER BY sum(amount) DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, revenue_rank, so_far / total AS cumulative_share,
       CASE WHEN so_far - earned < 0.8 * total THEN 'A' WHEN so_far - earned < 0.95 * total THEN 'B'
            ELSE 'C' END AS revenue_class
FROM products
