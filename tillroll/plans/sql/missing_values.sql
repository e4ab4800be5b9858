WITH ${flat_export}
SELECT column_name, n_missing, ${tenths}::DECIMAL(4,1) AS pct_missing
FROM (
    SELECT column_name, count(*) - count(cell_text) AS n_missing, 100 * n_missing AS part, count(*) AS whole
    FROM cells
    GROUP BY column_name
)
WHERE n_missing > 0
