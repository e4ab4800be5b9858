WITH ${csv_records}
SELECT sale_date, count(*) AS n_rows, count(DISTINCT file_name) AS n_files, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, coalesce(sum(quantity), 0)::BIGINT AS units
FROM incoming JOIN records USING (line_no)
GROUP BY sale_date
