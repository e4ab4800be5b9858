WITH days AS (
    SELECT customer_id, sale_date, arg_min([first_name, last_name, email], line_no) AS contact
    FROM sales_export
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
),
starts AS (FROM days QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY customer_id ORDER BY sale_date)),
versions AS (
    SELECT customer_id, row_number() OVER by_date::INTEGER AS version, contact[1] AS first_name,
           contact[2] AS last_name, contact[3] AS email, sale_date AS valid_from,
           lead(sale_date) OVER by_date AS valid_to
    FROM starts
    WINDOW by_date AS (PARTITION BY customer_id ORDER BY sale_date)
)
SELECT versions.*, count(*) AS n_days
FROM versions JOIN days USING (customer_id)
WHERE sale_date >= valid_from AND coalesce(sale_date < valid_to, true)
GROUP BY ALL
