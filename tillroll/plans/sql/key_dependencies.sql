WITH ${flat_export},
pairs AS (
    FROM (
        SELECT unnest(['item_id', 'sale_id', 'customer_id', 'product_id', 'channel']) AS key_column, column_name
        FROM export_columns
    )
    WHERE key_column != column_name
),
combinations AS (
    SELECT k.column_name AS key_column, v.column_name, k.cell_text AS key_text, v.cell_text, count(*) AS n
    FROM cells k JOIN cells v USING (line_no)
    WHERE k.column_name IN (SELECT key_column FROM pairs) AND k.cell_text IS NOT NULL AND v.cell_text IS NOT NULL
    GROUP BY ALL
),
per_key AS (
    SELECT key_column, column_name, key_text, count(*) AS n_values, sum(n) AS n_all, max(n) AS n_usual
    FROM combinations
    GROUP BY ALL
)
SELECT key_column, column_name, coalesce(sum(n_all), 0)::BIGINT AS n_rows, count(key_text) AS n_keys,
       count(*) FILTER (n_values > 1) AS n_broken_keys, coalesce(sum(n_all - n_usual), 0)::BIGINT AS n_rows_off,
       n_broken_keys = 0 AS holds
FROM pairs LEFT JOIN per_key USING (key_column, column_name)
GROUP BY key_column, column_name
