SELECT customer_id, first_name, last_name, email, min(sale_date) OVER buyer AS first_date, sale_date AS last_date,
       line_no, count(*) OVER buyer AS n_rows
FROM sales_export
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
WINDOW buyer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (buyer ORDER BY sale_date DESC, line_no) = 1
