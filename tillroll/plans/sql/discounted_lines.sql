SELECT line_no, item_id, sale_id, sale_date, product_id, quantity, original_price, discount_applied, discount_percent
FROM sales_export
WHERE discount_applied > 0
