WITH ${csv_records},
arguments(date_argument) AS (VALUES ('20250616'), ('20250618'), ('20250619'), ('20250628'), ('20250631')),
first_lines AS (SELECT file_name, min(line_no) AS first_line FROM export_csv GROUP BY file_name),
runs AS (
    SELECT date_argument, file_name, try_strptime(date_argument, '%Y%m%d')::DATE AS sale_date,
           row_number() OVER (ORDER BY date_argument, first_line) AS run,
           CASE WHEN sale_date IS NULL THEN 'bad_argument'
                WHEN n_corrupt + n_bad_dates > 0 THEN 'unreadable' END AS refusal
    FROM arguments, files JOIN first_lines USING (file_name)
),
run_rows AS (SELECT incoming.*, run FROM incoming JOIN records USING (line_no) JOIN runs USING (file_name, sale_date)),
-- Faults are judged by day, so each run stands in for a day of its own.
judged AS (
    WITH incoming AS (SELECT * REPLACE (run AS sale_date) FROM run_rows), ${faults}
    SELECT sale_date AS run, status AS verdict, n_rows, blocking_rows AS n_blocking FROM verdicts
),
accepted AS (
    SELECT run_rows.*, run AS first_load, run AS last_load FROM run_rows JOIN judged USING (run) WHERE verdict = 'loaded'
),
${loaded_tables}
SELECT date_argument, file_name, coalesce(refusal, verdict, 'empty') AS status,
       CASE status WHEN 'bad_argument' THEN 2 WHEN 'unreadable' THEN 1 WHEN 'rejected' THEN 1 ELSE 0 END AS exit_code,
       CASE WHEN refusal IS NULL THEN coalesce(n_rows, 0) END AS rows_matched,
       CASE WHEN refusal IS NULL THEN coalesce(n_blocking, 0) END AS blocking_rows,
       (SELECT count(*) FROM customers WHERE added_by = run) AS new_customers,
       (SELECT count(*) FROM products WHERE added_by = run) AS new_products,
       (SELECT count(*) FROM sales WHERE added_by = run) AS new_sales,
       (SELECT count(*) FROM sale_items WHERE added_by = run) AS new_items
FROM runs LEFT JOIN judged USING (run)
