${table_columns}
SELECT table_name,
       count(cell_text) FILTER (position = 1) AS n_rows,
       coalesce(sum(TRY_CAST(cell_text AS BIGINT)) FILTER (position = 1), 0)::DECIMAL(38,0) AS key_sum,
       count(table_cells.position) - count(cell_text) AS n_null_cells,
       coalesce(sum(length(cell_text)) FILTER (regexp_matches(column_name, '_name|_label|email|gender')), 0)::BIGINT
           AS text_length
FROM table_columns LEFT JOIN table_cells USING (table_name, column_name, position)
GROUP BY table_name
