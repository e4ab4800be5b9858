WITH ${flat_export},
${faults},
loads AS (
    SELECT table_name, unnest(['2025-06-17', '2025-06-18', '2025-06-19', '2025-06-20'])::DATE AS load_date
    FROM warehouse_tables
),
accepted AS (
    SELECT *, sale_date AS first_load, sale_date AS last_load FROM loadable SEMI JOIN loads ON sale_date = load_date
),
${loaded_tables}
SELECT load_date, table_name, coalesce(status, 'empty') AS status, coalesce(blocking_rows, 0) AS blocking_rows,
       (SELECT count(*) FROM table_rows t
        WHERE t.table_name = loads.table_name AND coalesce(added_by <= load_date, true)) AS n_rows
FROM loads LEFT JOIN verdicts ON sale_date = load_date
