SELECT n_items, count(*) AS n_sales, row_number() OVER (ORDER BY n_items)::INTEGER AS position
FROM (SELECT count(item_id) AS n_items FROM sales_export WHERE sale_id IS NOT NULL GROUP BY sale_id)
GROUP BY n_items
