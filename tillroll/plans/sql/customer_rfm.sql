WITH buyers AS (
    SELECT customer_id, ((SELECT max(sale_date) FROM wh_sales) - max(sale_date))::INTEGER AS recency_days,
           count(DISTINCT sale_id) AS n_sales, coalesce(sum(${amount}), 0)::DECIMAL(32,2) AS revenue
    FROM wh_sales LEFT JOIN wh_sale_items USING (sale_id)
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_sales) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
