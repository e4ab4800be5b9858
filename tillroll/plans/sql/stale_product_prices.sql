WITH items AS (
    FROM sales_export
    WHERE COLUMNS('^(sale_date|item_id|product_id|quantity|catalog_price|cost_price)\z') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sale_date, line_no) = 1
),
latest AS (FROM items QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date DESC, line_no DESC) = 1)
SELECT product_id, p.catalog_price AS stored_catalog_price, p.cost_price AS stored_cost_price,
       latest.catalog_price AS latest_catalog_price, latest.cost_price AS latest_cost_price,
       min(i.sale_date) AS stale_since, count(*) AS n_stale,
       sum(i.quantity * (i.cost_price - p.cost_price)::DECIMAL(22,2))::DECIMAL(32,2) AS cost_gap
FROM items i JOIN wh_products p USING (product_id) JOIN latest USING (product_id)
WHERE i.catalog_price != p.catalog_price OR i.cost_price != p.cost_price
GROUP BY ALL
