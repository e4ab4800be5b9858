WITH ${csv_records}
SELECT line_no, file_name, typed_rows.* EXCLUDE (line_no), corrupt
FROM typed_rows JOIN records USING (line_no)
