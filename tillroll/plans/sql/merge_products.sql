SELECT product_id, product_name,
       (SELECT label_text FROM wh_labels WHERE lookup_name = 'categories' AND label_id = category_id) AS category,
       (SELECT label_text FROM wh_labels WHERE lookup_name = 'brands' AND label_id = brand_id) AS brand,
       (SELECT label_text FROM wh_labels WHERE lookup_name = 'colors' AND label_id = color_id) AS color,
       (SELECT label_text FROM wh_labels WHERE lookup_name = 'sizes' AND label_id = size_id) AS size,
       catalog_price, cost_price, false AS is_new
FROM wh_products
UNION ALL
SELECT product_id, product_name, category, brand, color, size, catalog_price, cost_price, true
FROM sales_export ANTI JOIN wh_products USING (product_id)
WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date, line_no) = 1
