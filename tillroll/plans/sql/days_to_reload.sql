WITH days AS (
    SELECT sale_date, count(DISTINCT item_id) AS n_items,
           count(DISTINCT item_id) FILTER (is_missing) AS n_missing,
           min(line_no) FILTER (is_missing) AS first_missing_line,
           (SELECT count(*) FROM wh_sales WHERE wh_sales.sale_date = lines.sale_date) AS n_stored_sales
    FROM (
        SELECT *, item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM wh_sale_items) AS is_missing
        FROM sales_export
    ) lines
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date
)
SELECT *, CASE WHEN n_missing = 0 THEN 'complete' WHEN n_stored_sales = 0 THEN 'never_loaded' ELSE 'incomplete' END
              AS status
FROM days
