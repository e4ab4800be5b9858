WITH ${csv_records}
SELECT line_no, file_name, cell_text AS date_text, sale_date,
       cell_text IS NOT NULL AND sale_date IS NULL AS malformed,
       n_corrupt + n_bad_dates = 0 AS file_readable
FROM records JOIN text_cells USING (line_no) JOIN typed_rows USING (line_no) JOIN files USING (file_name)
WHERE column_name = 'sale_date' AND NOT corrupt
