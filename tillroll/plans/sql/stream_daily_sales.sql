SELECT sale_date, count(*) AS n_rows, count(DISTINCT sale_id) AS n_sales
FROM sales_export
WHERE sale_date IS NOT NULL
GROUP BY sale_date
