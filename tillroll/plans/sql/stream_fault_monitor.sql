SELECT sale_date, column_name, rule, count(*) AS n_faults, min(line_no) AS first_line_no
FROM (${check_row_constraints})
GROUP BY ALL
