WITH lines AS (
    SELECT DISTINCT sale_date, item_id, product_id, original_price, quantity,
           coalesce(discount_applied, 0.00) AS discount_applied
    FROM sales_export
    WHERE sale_date IS NOT NULL AND item_id IS NOT NULL AND product_id IS NOT NULL AND original_price IS NOT NULL
      AND quantity > 0
)
SELECT window_start, label_text AS category, count(*) AS n_rows, sum(quantity)::BIGINT AS units,
       sum(${amount})::DECIMAL(32,2) AS revenue
FROM (SELECT *, sale_date - unnest(range(7))::INTEGER AS window_start FROM lines)
LEFT JOIN wh_products USING (product_id)
LEFT JOIN wh_labels ON lookup_name = 'categories' AND label_id = category_id
GROUP BY ALL
