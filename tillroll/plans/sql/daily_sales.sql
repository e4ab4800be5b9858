SELECT sale_date, count(DISTINCT sale_id) AS n_sales, row_number() OVER (ORDER BY sale_date)::INTEGER AS position
FROM sales_export
WHERE sale_date IS NOT NULL
GROUP BY sale_date
