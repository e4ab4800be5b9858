WITH uses AS (
    SELECT lookup_name, label_id
    FROM (
        UNPIVOT wh_customers ON age_range_id AS age_ranges, country_id AS countries INTO NAME lookup_name VALUE label_id
    )
    UNION ALL
    SELECT lookup_name, label_id
    FROM (
        UNPIVOT wh_products ON category_id AS categories, brand_id AS brands, color_id AS colors, size_id AS sizes
        INTO NAME lookup_name VALUE label_id
    )
),
counted AS (
    SELECT label_id, lookup_name, label_text, count(uses.label_id) AS refs_before
    FROM wh_labels LEFT JOIN uses USING (lookup_name, label_id)
    GROUP BY ALL
)
SELECT label_id, lookup_name, label_text,
       first_value(label_id) OVER (variants ORDER BY refs_before DESC, label_id) AS survivor_id,
       refs_before,
       CASE WHEN label_id = survivor_id THEN sum(refs_before) OVER variants ELSE 0 END::BIGINT AS refs_after
FROM counted
WINDOW variants AS (PARTITION BY lookup_name, lower(trim(label_text, ' ')))
