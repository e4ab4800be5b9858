WITH ${flat_export},
${faults},
${empty_warehouse},
accepted AS (SELECT *, sale_date AS first_load, sale_date AS last_load FROM loadable),
${loaded_tables},
${table_columns}
SELECT table_name, column_name, position,
       column_name NOT IN ('campaign_name', 'first_name', 'last_name', 'email', 'gender', 'signup_date') AS required,
       count(table_cells.position) AS n_rows,
       count(table_cells.position) - count(cell_text) AS n_null,
       count(DISTINCT cell_text) AS n_distinct
FROM table_columns LEFT JOIN table_cells USING (table_name, column_name, position)
GROUP BY table_name, column_name, position
