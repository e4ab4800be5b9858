WITH offers AS (
    SELECT sale_date, product_id, line_no, product_name,
           (SELECT min(label_id) FROM wh_labels WHERE lookup_name = 'categories' AND label_text = category)
               AS category_id,
           (SELECT min(label_id) FROM wh_labels WHERE lookup_name = 'brands' AND label_text = brand) AS brand_id,
           (SELECT min(label_id) FROM wh_labels WHERE lookup_name = 'colors' AND label_text = color) AS color_id,
           (SELECT min(label_id) FROM wh_labels WHERE lookup_name = 'sizes' AND label_text = size) AS size_id,
           catalog_price, cost_price
    FROM sales_export
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date, product_id ORDER BY line_no) = 1
)
SELECT *, list_count([category_id, brand_id, color_id, size_id]) = 4 AS resolved FROM offers
