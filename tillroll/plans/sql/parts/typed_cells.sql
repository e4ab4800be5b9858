-- From `text_cells` (line_no, column_name, cell_text): the `malformed` ones, and the `typed_rows` that they make up.
read_cells AS (
    SELECT line_no, column_name, column_type, cell_text,
           regexp_full_match(cell_text, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
           CASE
               WHEN column_type = 'string' THEN cell_text
               WHEN column_type = 'date' THEN CASE
                   WHEN regexp_matches(cell_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)') AND cell_text NOT LIKE '0000%'
                   THEN TRY_CAST(left(cell_text, 10) AS DATE)::VARCHAR
               END
               WHEN NOT is_number THEN NULL
               WHEN column_type = 'bigint' THEN TRY_CAST(split_part(cell_text, '.', 1) AS BIGINT)::VARCHAR
               WHEN column_type = 'int' THEN TRY_CAST(split_part(cell_text, '.', 1) AS INTEGER)::VARCHAR
               ELSE TRY_CAST(round(TRY_CAST(regexp_extract(cell_text, '^[^.]*(\..{1,3})?') AS DECIMAL(38,3)), 2)
                             AS DECIMAL(10,2))::VARCHAR
           END AS accepted_text
    FROM text_cells JOIN export_columns USING (column_name)
),
malformed AS (FROM read_cells WHERE cell_text IS NOT NULL AND accepted_text IS NULL),
typed_rows AS (
    SELECT line_no, c[1]::BIGINT AS item_id, c[2]::BIGINT AS sale_id, c[3]::DATE AS sale_date,
           c[4]::BIGINT AS customer_id, c[5] AS first_name, c[6] AS last_name, c[7] AS email, c[8] AS gender,
           c[9] AS age_range, c[10]::DATE AS signup_date, c[11] AS country, c[12]::BIGINT AS product_id,
           c[13] AS product_name, c[14] AS category, c[15] AS brand, c[16] AS color, c[17] AS size,
           c[18]::DECIMAL(10,2) AS catalog_price, c[19]::DECIMAL(10,2) AS cost_price, c[20] AS channel,
           c[21] AS channel_campaigns, c[22]::INTEGER AS quantity, c[23]::DECIMAL(10,2) AS original_price,
           c[24]::DECIMAL(10,2) AS discount_applied, c[25]::INTEGER AS discounted, c[26] AS discount_percent,
           c[27]::DECIMAL(10,2) AS unit_price, c[28]::DECIMAL(10,2) AS item_total, c[29]::DECIMAL(10,2) AS total_amount
    FROM (
        SELECT line_no, list(accepted_text ORDER BY position) AS c
        FROM read_cells JOIN export_columns USING (column_name)
        GROUP BY line_no
    )
)
