WITH ${stored_tables},
${star},
${stored_names},
renames(lookup_name, label_text, new_text) AS (VALUES
    ('channels', 'Website', 'Web Store'), ('categories', 'Knitwaer', 'Knitwear'), ('colors', 'Ink', 'Midnight Ink')
),
allowed AS (FROM renames r ANTI JOIN stored_names s ON s.lookup_name = r.lookup_name AND s.label_text = r.new_text),
shown AS (
    SELECT lookup_name, label_text, count(*) AS n_items
    FROM (
        UNPIVOT star
        ON country AS countries, category AS categories, brand AS brands, color AS colors, size AS sizes,
           age_range AS age_ranges, channel AS channels
        INTO NAME lookup_name VALUE label_text
    )
    GROUP BY ALL
)
SELECT lookup_name, label_id, label_text AS old_text, coalesce(new_text, label_text) AS label_text,
       coalesce(n_items, 0) AS n_items
FROM stored_names LEFT JOIN allowed USING (lookup_name, label_text) LEFT JOIN shown USING (lookup_name, label_text)
