WITH ${export_columns},
${stored_tables},
${star},
incoming AS (
    SELECT * REPLACE (coalesce(discount_applied, 0.00) AS discount_applied)
    FROM sales_export
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
),
${cells},
star_cells AS (
    FROM (SELECT item_id, CAST(COLUMNS(* EXCLUDE (item_id)) AS VARCHAR) FROM star)
    UNPIVOT INCLUDE NULLS (warehouse_text FOR column_name IN (COLUMNS(* EXCLUDE (item_id))))
)
SELECT item_id, column_name, line_no, cell_text AS export_text, warehouse_text
FROM cells
JOIN incoming USING (line_no)
JOIN star_cells USING (item_id, column_name)
JOIN export_columns USING (column_name)
WHERE position <= 24 AND export_text IS DISTINCT FROM warehouse_text
