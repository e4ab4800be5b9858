labels AS (FROM wh_labels),
channels AS (FROM wh_channels),
customers AS (FROM wh_customers),
products AS (FROM wh_products),
sales AS (FROM wh_sales),
sale_items AS (FROM wh_sale_items)
