WITH ${flat_export},
${stored_names},
entries AS (
    SELECT lookup_name, label_text, 0 AS stored_rows, count(DISTINCT [campaign_name]) AS offers
    FROM label_cells
    WHERE sale_date IS NOT NULL
    GROUP BY lookup_name, label_text, sale_date
    UNION ALL
    SELECT lookup_name, label_text, 1, 0 FROM stored_names
)
SELECT lookup_name, label_text, sum(stored_rows)::BIGINT AS n_stored, sum(offers)::BIGINT AS n_offered,
       max(offers) AS max_per_day
FROM entries
GROUP BY ALL
HAVING n_stored + n_offered > 1
