${export_columns},
-- The spellings of a missing value.
missing_tokens(token) AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                   '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
),
split_lines AS (
    SELECT line_no, file_name, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(
                CASE WHEN is_header THEN regexp_replace(csv_text, '^\x{FEFF}', '') ELSE csv_text END || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM export_csv
),
headers AS (SELECT file_name, fields AS header FROM split_lines WHERE is_header),
records AS (
    SELECT line_no, file_name, header, fields, len(fields) > len(header) AS corrupt
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header
),
text_cells AS (
    SELECT line_no, column_name, CASE WHEN NOT corrupt AND cell NOT IN (FROM missing_tokens) THEN cell END AS cell_text
    FROM (
        SELECT line_no, corrupt, column_name, fields[list_position(header, column_name)] AS cell
        FROM (SELECT *, unnest((SELECT list(column_name) FROM export_columns)) AS column_name FROM records)
    )
),
${typed_cells},
files AS (
    SELECT file_name, count(line_no) AS n_records, count(*) FILTER (corrupt) AS n_corrupt,
           count(*) FILTER (line_no IN (SELECT line_no FROM malformed WHERE column_name = 'sale_date')) AS n_bad_dates
    FROM headers LEFT JOIN records USING (file_name)
    GROUP BY file_name
),
-- The rows of the readable files.
incoming AS (
    SELECT typed_rows.*
    FROM typed_rows JOIN records USING (line_no) JOIN files USING (file_name)
    WHERE n_corrupt = 0 AND n_bad_dates = 0
),
${cells}
