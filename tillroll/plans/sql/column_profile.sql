WITH ${flat_export}
SELECT column_name, position, column_type, count(cell_text) AS n_non_null, count(line_no) - count(cell_text) AS n_null,
       count(DISTINCT cell_text) AS n_distinct, arg_min_null(cell_text, line_no) AS example
FROM export_columns LEFT JOIN cells USING (column_name)
GROUP BY ALL
