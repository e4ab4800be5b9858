WITH items AS (
    SELECT * REPLACE (coalesce(discount_applied, 0.00) AS discount_applied)
    FROM sales_export
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
),
totals AS (SELECT sale_id, sum(${amount}) AS sale_total FROM items GROUP BY sale_id),
figures AS (
    SELECT item_id,
           unnest(['discounted', 'discount_percent', 'unit_price', 'item_total', 'total_amount']) AS column_name,
           line_no,
           unnest([discounted::VARCHAR, discount_percent, unit_price::VARCHAR, item_total::VARCHAR,
                   total_amount::VARCHAR]) AS stated,
           unnest([(discount_applied > 0)::INTEGER, ${discount_steps} * 0.01, original_price - discount_applied,
                   ${amount}, sale_total]::DECIMAL(32,2)[]) AS computed
    FROM items LEFT JOIN totals USING (sale_id)
)
FROM figures
WHERE CASE
    WHEN column_name != 'discount_percent' THEN stated::DECIMAL(32,2) IS DISTINCT FROM computed
    WHEN regexp_full_match(stated, '[+-]?[0-9]+(\.[0-9]+)?%')
        THEN coalesce(TRY_CAST(stated[:-2] AS DECIMAL(38,20)) != computed::DECIMAL(38,20), true)
    ELSE computed IS NOT NULL
END
