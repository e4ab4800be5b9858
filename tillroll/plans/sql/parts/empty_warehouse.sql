wh_labels AS (FROM main.wh_labels LIMIT 0),
wh_channels AS (FROM main.wh_channels LIMIT 0),
wh_customers AS (FROM main.wh_customers LIMIT 0),
wh_products AS (FROM main.wh_products LIMIT 0),
wh_sales AS (FROM main.wh_sales LIMIT 0),
wh_sale_items AS (FROM main.wh_sale_items LIMIT 0)
