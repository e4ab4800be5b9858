WITH ${flat_export},
offers AS (
    SELECT sale_date, table_name, min(line_no) FILTER (cell_text IS NOT NULL OR table_name = 'sale_items') AS first_line
    FROM cells JOIN warehouse_tables USING (column_name) JOIN incoming USING (line_no)
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date, table_name, cell_text,
             CASE table_name WHEN 'channels' THEN channel_campaigns WHEN 'sale_items' THEN line_no::VARCHAR END
)
SELECT sale_date, table_name, count(first_line) AS n_rows, max(first_line) AS last_line_no
FROM offers
GROUP BY ALL
