WITH corrections AS (
    SELECT item_id, sale_id, line_no, product_id, quantity, original_price,
           coalesce(discount_applied, 0.00) AS discount_applied
    FROM sales_export SEMI JOIN wh_sale_items USING (item_id, sale_id) SEMI JOIN wh_products USING (product_id)
    WHERE quantity > 0 AND original_price IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
),
corrected AS (FROM corrections UNION ALL BY NAME FROM wh_sale_items ANTI JOIN corrections USING (item_id)),
was AS (SELECT *, ${amount} AS amount, sum(${amount}) OVER (PARTITION BY sale_id) AS total FROM wh_sale_items),
now AS (SELECT *, ${amount} AS amount, sum(${amount}) OVER (PARTITION BY sale_id) AS total FROM corrected)
SELECT now.* EXCLUDE (amount, total),
       was.amount::DECIMAL(22,2) AS old_item_total, now.amount::DECIMAL(22,2) AS new_item_total,
       was.total::DECIMAL(32,2) AS old_sale_total, now.total::DECIMAL(32,2) AS new_sale_total
FROM now JOIN was USING (item_id)
WHERE (now.product_id, now.quantity, now.original_price, now.discount_applied)
   != (was.product_id, was.quantity, was.original_price, was.discount_applied)
