WITH ${flat_export},
${faults},
${requests},
days AS (
    SELECT target_date, (SELECT count(*) FROM sales_export) AS rows_read, count(line_no) AS rows_matched,
           count(DISTINCT customer_id) AS customers_offered, count(DISTINCT product_id) AS products_offered,
           count(DISTINCT sale_id) AS sales_offered,
           count(*) FILTER (line_no IN (SELECT line_no FROM faults WHERE blocking)) AS blocking_rows
    FROM (SELECT DISTINCT target_date FROM requests) LEFT JOIN sales_export ON sale_date = target_date
    GROUP BY target_date
)
SELECT request_id, target_date,
       CASE WHEN target_date IS NULL THEN 'bad_argument' WHEN rows_matched = 0 THEN 'empty'
            WHEN blocking_rows > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       days.* EXCLUDE (target_date)
FROM requests LEFT JOIN days USING (target_date)
