FROM (
    SELECT product_id,
           count(DISTINCT COLUMNS('^(product_name|category|brand|color|size|catalog_price|cost_price)\z')) AS "n_\1"
    FROM sales_export
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
WHERE greatest(n_product_name, n_category, n_brand, n_color, n_size, n_catalog_price, n_cost_price) > 1
