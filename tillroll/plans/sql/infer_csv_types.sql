WITH ${csv_records},
header_cells AS (
    SELECT file_name, generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS column_name FROM headers
),
seen AS (
    SELECT file_name, position, column_name, line_no,
           CASE WHEN fields[position] NOT IN (FROM missing_tokens) THEN fields[position] END AS cell
    FROM header_cells LEFT JOIN (FROM records WHERE NOT corrupt) USING (file_name)
),
counted AS (
    SELECT file_name, position, column_name, count(cell) AS n_present, count(line_no) - count(cell) AS n_missing,
           count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS n_integers,
           count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numbers
    FROM seen
    GROUP BY ALL
)
SELECT file_name, position, column_name,
       CASE WHEN n_present > 0 AND n_missing = 0 AND n_integers = n_present THEN 'integer'
            WHEN n_numbers = n_present THEN 'float' ELSE 'text' END AS inferred_type,
       n_present, n_missing
FROM counted
