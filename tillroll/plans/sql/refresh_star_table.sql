WITH star_before AS (WITH ${stored_tables}, ${star} FROM star),
${flat_export},
${faults},
accepted AS (SELECT *, sale_date AS first_load, sale_date AS last_load FROM loadable WHERE sale_date = '2025-06-16'),
${loaded_tables},
${star}
SELECT *, CASE WHEN item_id IN (SELECT item_id FROM star_before) THEN 'updated' ELSE 'inserted' END AS action
FROM (FROM star EXCEPT FROM star_before)
