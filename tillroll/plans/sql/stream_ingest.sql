WITH ${flat_export},
${faults},
accepted AS (SELECT *, sale_date AS first_load, sale_date AS last_load FROM incoming ANTI JOIN faults USING (line_no)),
${loaded_tables},
${star}
FROM star
