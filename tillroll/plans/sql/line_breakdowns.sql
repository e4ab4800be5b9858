WITH ${category_values}
SELECT column_name, label_text, count(*) AS n_rows, row_number() OVER (
    PARTITION BY column_name ORDER BY CASE WHEN column_name != 'age_range' THEN count(*) END DESC, label_text
)::INTEGER AS position
FROM category_values
WHERE column_name IN ('category', 'country', 'channel', 'age_range')
GROUP BY column_name, label_text
