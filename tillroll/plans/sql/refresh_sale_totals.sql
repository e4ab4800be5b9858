WITH new_items AS (
    SELECT * REPLACE (coalesce(discount_applied, 0.00) AS discount_applied)
    FROM sales_export ANTI JOIN wh_sale_items USING (item_id)
    WHERE sale_date IS NOT NULL AND item_id IS NOT NULL AND sale_id IS NOT NULL AND original_price IS NOT NULL
      AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_date, line_no) = 1
)
SELECT sale_id, count(*) AS n_new_items, totals.total_amount AS old_total,
       (coalesce(old_total, 0) + sum(${amount}))::DECIMAL(32,2) AS new_total
FROM new_items LEFT JOIN (${sale_totals}) totals USING (sale_id)
GROUP BY sale_id, old_total
