SELECT discount_percent, count(*) AS n_rows, count(*) FILTER (discount_applied > 0) AS n_discounted,
       row_number() OVER (ORDER BY count(*) DESC, discount_percent)::INTEGER AS position
FROM sales_export
WHERE discount_percent IS NOT NULL
GROUP BY discount_percent
