WITH ${csv_records}
SELECT line_no, column_name, file_name, cell_text,
       CASE WHEN column_type = 'date' THEN 'bad_date' WHEN is_number THEN 'out_of_range' ELSE 'not_a_number' END
           AS problem
FROM malformed JOIN records USING (line_no)
