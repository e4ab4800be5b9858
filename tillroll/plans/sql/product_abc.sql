WITH products AS (
    SELECT product_id, sum(${amount})::DECIMAL(32,2) AS revenue FROM wh_sale_items GROUP BY ALL HAVING revenue > 0
)
SELECT *, row_number() OVER best_first AS position, (sum(revenue) OVER best_first)::DECIMAL(32,2) AS running_revenue,
       CASE WHEN 100 * (running_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (running_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM products
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
