-- From `incoming` rows: every cell as text, and the non-null labels among them.
cells AS (
    FROM (SELECT line_no, CAST(COLUMNS(* EXCLUDE (line_no)) AS VARCHAR) FROM incoming)
    UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
label_cells AS (
    SELECT line_no, sale_date, item_id, column_name, table_name AS lookup_name, cell_text AS label_text,
           CASE WHEN table_name = 'channels' THEN channel_campaigns END AS campaign_name
    FROM cells JOIN warehouse_tables USING (column_name) JOIN incoming USING (line_no)
    WHERE holds_labels AND cell_text IS NOT NULL
)
