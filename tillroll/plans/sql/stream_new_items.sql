SELECT item_id, line_no, sale_date, sale_id, product_id, quantity, original_price,
       coalesce(discount_applied, 0.00) AS discount_applied, count(*) OVER (PARTITION BY item_id) AS n_copies
FROM sales_export ANTI JOIN wh_sale_items USING (item_id)
WHERE item_id IS NOT NULL AND sale_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_date, line_no) = 1
