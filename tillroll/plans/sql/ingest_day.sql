WITH ${csv_records},
${faults},
accepted AS (SELECT *, sale_date AS first_load, sale_date AS last_load FROM loadable WHERE sale_date = '2025-06-16'),
${loaded_tables},
${star}
FROM star
