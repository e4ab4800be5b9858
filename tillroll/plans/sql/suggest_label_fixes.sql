WITH ${flat_export},
counts AS (SELECT lookup_name, label_text, count(*) AS n_rows FROM label_cells GROUP BY ALL),
strays AS (FROM counts ANTI JOIN wh_labels USING (lookup_name, label_text) WHERE lookup_name != 'channels'),
compared AS (
    SELECT lookup_name, strays.label_text, known.label_text AS suggestion, label_id, coalesce(known.n_rows, 0) AS uses,
           regexp_extract_all(lower(trim(strays.label_text, ' ')), '(?s).') AS one,
           regexp_extract_all(lower(trim(known.label_text, ' ')), '(?s).') AS other
    FROM strays JOIN (FROM wh_labels LEFT JOIN counts USING (lookup_name, label_text)) known USING (lookup_name)
),
-- DuckDB counts edits in bytes, so each code point of a pair is first replaced by a one-byte stand-in.
near AS (
    SELECT *, levenshtein(
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''), ''),
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], ''), '')
    )::INTEGER AS distance
    FROM (SELECT *, list_distinct(one || other) AS alphabet FROM compared)
    WHERE distance <= 2
)
SELECT lookup_name, label_text, n_rows, suggestion, distance
FROM strays LEFT JOIN near USING (lookup_name, label_text)
QUALIFY row_number() OVER (PARTITION BY lookup_name, label_text ORDER BY distance, uses DESC, label_id) = 1
