WITH ${flat_export},
${stored_tables},
${stored_names},
${table_columns},
foreign_keys AS (
    SELECT child.table_name, column_name, parent.table_name AS parent_name
    FROM table_columns child JOIN table_columns parent USING (column_name)
    WHERE child.position > 1 AND parent.position = 1
),
children AS (SELECT column_name, TRY_CAST(cell_text AS BIGINT) AS id FROM table_cells WHERE position > 1),
parents AS (SELECT column_name, TRY_CAST(cell_text AS BIGINT) AS id FROM table_cells WHERE position = 1),
orphans AS (FROM children ANTI JOIN parents USING (column_name, id)),
unused AS (FROM parents ANTI JOIN children USING (column_name, id)),
known(table_name, cell_text) AS (
    SELECT lookup_name, label_text FROM stored_names
    UNION ALL
    SELECT table_name, cell_text FROM table_cells SEMI JOIN warehouse_tables USING (table_name, column_name)
),
misses AS (FROM cells JOIN warehouse_tables USING (column_name) ANTI JOIN known USING (table_name, cell_text))
SELECT table_name, column_name,
       (SELECT count(*) FROM children WHERE column_name = k.column_name) AS n_children,
       (SELECT count(*) FROM parents WHERE column_name = k.column_name) AS n_parents,
       (SELECT count(*) FROM orphans WHERE column_name = k.column_name) AS n_orphans,
       (SELECT min(id) FROM orphans WHERE column_name = k.column_name) AS lowest_orphan,
       (SELECT count(*) FROM unused WHERE column_name = k.column_name) AS n_unused,
       (SELECT count(cell_text) FROM misses WHERE table_name = parent_name) AS n_export_misses
FROM foreign_keys k
