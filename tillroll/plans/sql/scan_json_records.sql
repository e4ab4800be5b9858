WITH ${export_columns},
checked AS (
    SELECT payload_id, json_text, CASE
        WHEN json_text IS NULL OR NOT json_valid(json_text) THEN true
        WHEN json_type(json_text) != 'ARRAY' THEN true
        ELSE len([kind FOR kind IN json_type(json_text, '$[*]') IF kind != 'OBJECT']) > 0
    END AS corrupt
    FROM task_payloads
),
-- Numbers are put in quotes, so that they are read as they were written.
arrays AS (
    SELECT payload_id, json_extract(array_to_string([
        CASE WHEN regexp_matches(token, '^-?[0-9]') THEN '"' || token || '"' ELSE token END
        FOR token IN regexp_extract_all(if(corrupt, '[]', json_text), '"(?:[^"\\]|\\.)*"|[0-9-][0-9.eE+-]*|[^"0-9-]+')
    ], ''), '$[*]') AS objects
    FROM checked
),
objects AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, *
    FROM (SELECT payload_id, generate_subscripts(objects, 1)::INTEGER AS position, unnest(objects) AS body FROM arrays)
),
text_cells AS (
    SELECT line_no, column_name, json_extract_string(body, column_name) AS cell_text
    FROM (SELECT *, unnest((SELECT list(column_name) FROM export_columns)) AS column_name FROM objects)
),
${typed_cells}
SELECT payload_id, position, typed_rows.* EXCLUDE (line_no), false AS corrupt
FROM objects JOIN typed_rows USING (line_no)
UNION ALL BY NAME
SELECT payload_id, 0 AS position, corrupt FROM checked WHERE corrupt
