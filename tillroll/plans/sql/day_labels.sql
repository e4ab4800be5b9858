WITH ${flat_export}
SELECT sale_date, lookup_name,
       row_number() OVER (PARTITION BY sale_date, lookup_name ORDER BY min(line_no))::INTEGER AS position,
       label_text, campaign_name, min(line_no) AS first_line_no
FROM label_cells
WHERE sale_date IS NOT NULL
GROUP BY sale_date, lookup_name, label_text, campaign_name
