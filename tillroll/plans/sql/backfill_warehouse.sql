WITH ${flat_export},
${faults},
accepted AS (SELECT *, sale_date AS first_load, sale_date AS last_load FROM loadable),
${loaded_tables},
${star}
FROM star
