WITH ${csv_records},
${faults},
day_rows AS (FROM incoming WHERE sale_date = '2025-06-17'),
accepted AS (SELECT *, 1 AS first_load, 1 AS last_load FROM day_rows SEMI JOIN loadable USING (line_no)),
${loaded_tables},
offers AS (
    SELECT DISTINCT table_name,
           CASE WHEN length(rtrim(cell_text, ' ')) <= max_length THEN cell_text[:max_length] ELSE cell_text END,
           CASE table_name WHEN 'sale_items' THEN line_no::VARCHAR WHEN 'channels' THEN CASE
               WHEN length(rtrim(channel_campaigns, ' ')) <= 100 THEN channel_campaigns[:100] ELSE channel_campaigns
           END END
    FROM cells JOIN day_rows USING (line_no) JOIN warehouse_tables USING (column_name)
    JOIN export_columns USING (column_name)
    WHERE cell_text IS NOT NULL OR table_name = 'sale_items'
),
changed AS (FROM wh_customers EXCEPT SELECT * EXCLUDE (added_by) FROM customers)
SELECT table_name,
       coalesce((SELECT status FROM verdicts SEMI JOIN day_rows USING (sale_date)), 'empty') AS status,
       count(table_rows.table_name) - count(added_by) AS rows_before,
       (SELECT count(*) FROM offers WHERE offers.table_name = warehouse_tables.table_name) AS rows_offered,
       count(added_by) AS rows_inserted,
       (SELECT count(*) FROM changed WHERE warehouse_tables.table_name = 'customers') AS rows_changed,
       count(table_rows.table_name) AS rows_after
FROM warehouse_tables LEFT JOIN table_rows USING (table_name)
GROUP BY table_name
