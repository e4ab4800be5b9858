-- The `faults` of the incoming rows, and a verdict on each day.
first_rows AS (
    SELECT line_no, sale_date,
           customer_id IS NOT NULL AND line_no = min(line_no) OVER (PARTITION BY sale_date, customer_id) AS of_customer,
           product_id IS NOT NULL AND line_no = min(line_no) OVER (PARTITION BY sale_date, product_id) AS of_product
    FROM incoming
),
faults AS (
    SELECT line_no, column_name, sale_date,
           CASE
               WHEN malformed.line_no IS NOT NULL AND position <= 24 THEN 'malformed'
               WHEN required AND cells.cell_text IS NULL THEN 'not_null'
               WHEN length(rtrim(cells.cell_text, ' ')) > max_length THEN 'too_long'
               WHEN column_name = 'gender' AND cells.cell_text NOT IN ('Female', 'Male', 'Other') THEN 'not_in_domain'
               WHEN column_name = 'quantity' AND TRY_CAST(cells.cell_text AS INTEGER) <= 0 THEN 'not_positive'
           END AS rule,
           cells.cell_text,
           sale_date IS NOT NULL AND CASE first_row_of
               WHEN 'customer_id' THEN of_customer WHEN 'product_id' THEN of_product ELSE true
           END AS blocking
    FROM cells
    JOIN export_columns USING (column_name)
    JOIN first_rows USING (line_no)
    LEFT JOIN malformed USING (line_no, column_name)
    WHERE rule IS NOT NULL
),
verdicts AS (
    SELECT sale_date, count(*) AS n_rows,
           count(*) FILTER (line_no IN (SELECT line_no FROM faults WHERE blocking)) AS blocking_rows,
           CASE WHEN blocking_rows > 0 THEN 'rejected' ELSE 'loaded' END AS status
    FROM incoming
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date
),
loadable AS (FROM incoming WHERE sale_date IN (SELECT sale_date FROM verdicts WHERE status = 'loaded'))
