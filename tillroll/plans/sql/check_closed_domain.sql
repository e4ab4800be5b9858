WITH ${flat_export},
${stored_names}
SELECT line_no, column_name, item_id, label_text, count(*) OVER (PARTITION BY column_name, label_text) AS n_rows
FROM label_cells ANTI JOIN stored_names USING (lookup_name, label_text)
