WITH ${flat_export},
firsts AS (
    SELECT lookup_name, label_text, sale_date AS first_date, line_no
    FROM label_cells
    WHERE sale_date IS NOT NULL AND lookup_name != 'channels'
    QUALIFY row_number() OVER (PARTITION BY lookup_name, label_text ORDER BY sale_date, line_no) = 1
),
known AS (SELECT lookup_name, label_text, min(label_id) AS stored_id FROM wh_labels GROUP BY ALL),
merged AS (
    SELECT *, coalesce(stored_id, (SELECT coalesce(max(label_id), 0) FROM wh_labels) + row_number() OVER (
        PARTITION BY stored_id ORDER BY first_date, line_no, lookup_name
    )) AS label_id
    FROM known FULL JOIN firsts USING (lookup_name, label_text)
)
SELECT lookup_name, label_text, label_id, stored_id,
       row_number() OVER (PARTITION BY lookup_name ORDER BY label_id) AS id_rank, first_date
FROM merged
