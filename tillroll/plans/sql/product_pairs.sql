WITH members AS (
    SELECT sale_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM wh_sale_items
    GROUP BY sale_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both / n_a AS confidence, n_both * (SELECT count(DISTINCT sale_id) FROM members) / (n_a * n_b) AS lift
FROM members a JOIN members b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b
HAVING n_both >= 3
