WITH ${flat_export},
offers AS (
    SELECT table_name, TRY_CAST(cell_text AS BIGINT) AS key_value, min(line_no) AS first_line_no,
           if(table_name = 'sale_items' OR key_value IS NULL, count(*), count(DISTINCT sale_date)) AS n_offered
    FROM cells JOIN warehouse_tables USING (column_name) JOIN incoming USING (line_no)
    WHERE NOT holds_labels AND sale_date IS NOT NULL
    GROUP BY table_name, key_value
),
known(table_name, key_value) AS (
    SELECT 'customers', customer_id FROM wh_customers
    UNION ALL SELECT 'products', product_id FROM wh_products
    UNION ALL SELECT 'sales', sale_id FROM wh_sales
    UNION ALL SELECT 'sale_items', item_id FROM wh_sale_items
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS rule,
       (known.key_value IS NOT NULL)::BIGINT AS n_stored, n_offered, first_line_no
FROM offers LEFT JOIN known USING (table_name, key_value)
WHERE key_value IS NULL OR n_stored + n_offered > 1
