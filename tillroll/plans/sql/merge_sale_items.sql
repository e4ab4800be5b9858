WITH offers AS (FROM sales_export WHERE sale_date IS NOT NULL AND item_id IS NOT NULL)
SELECT *, false AS is_new, (SELECT count(*) FROM offers WHERE offers.item_id = wh_sale_items.item_id) AS n_ignored
FROM wh_sale_items
UNION ALL
SELECT item_id, sale_id, product_id, quantity, original_price, coalesce(discount_applied, 0.00), true,
       count(*) OVER (PARTITION BY item_id) - 1
FROM offers ANTI JOIN wh_sale_items USING (item_id)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_date, line_no) = 1
