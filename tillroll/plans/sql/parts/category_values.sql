${flat_export},
category_values AS (
    SELECT line_no, column_name, cell_text AS label_text
    FROM cells
    WHERE cell_text IS NOT NULL AND column_name IN (
        'channel', 'channel_campaigns', 'category', 'brand', 'color', 'size', 'gender', 'age_range', 'country'
    )
)
