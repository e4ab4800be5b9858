WITH ${flat_export},
${faults},
accepted AS (SELECT *, sale_date AS first_load, sale_date AS last_load FROM loadable),
${loaded_tables},
contact_versions AS (
    SELECT customer_id, NULL AS sale_date, [first_name, last_name, email] AS contact FROM wh_customers
    UNION ALL
    SELECT customer_id, sale_date, arg_min([first_name, last_name, email], line_no) FROM offered GROUP BY ALL
),
changes AS (
    SELECT sale_date, lag(contact) OVER (PARTITION BY customer_id ORDER BY sale_date NULLS FIRST) AS previous
    FROM contact_versions
    QUALIFY previous IS NOT NULL AND contact IS DISTINCT FROM previous
)
SELECT sale_date, status, n_rows,
       count(*) FILTER (holds_labels) AS new_labels,
       count(*) FILTER (table_name = 'customers') AS new_customers,
       count(*) FILTER (table_name = 'products') AS new_products,
       count(*) FILTER (table_name = 'sales') AS new_sales,
       count(*) FILTER (table_name = 'sale_items') AS new_items,
       (SELECT count(*) FROM changes WHERE changes.sale_date = verdicts.sale_date) AS changed_customers
FROM verdicts LEFT JOIN (table_rows JOIN warehouse_tables USING (table_name)) ON added_by = sale_date
GROUP BY sale_date, status, n_rows
