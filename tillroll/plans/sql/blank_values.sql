WITH ${flat_export}
SELECT column_name, count(*) FILTER (cell_text = '') AS n_empty,
       count(*) FILTER (regexp_full_match(cell_text, '[\pZ\t-\r\x{85}]*')) AS n_blank,
       CASE WHEN column_name IN ('first_name', 'last_name', 'email', 'total_amount')
           THEN coalesce(nullif(count(line_no) - count(cell_text), 0), n_blank)
       END AS missing_or_blank
FROM export_columns LEFT JOIN cells USING (column_name)
GROUP BY column_name
