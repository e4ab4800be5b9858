WITH counts AS (
    SELECT count(*) AS n_rows, count(DISTINCT item_id) AS n_items, count(DISTINCT sale_id) AS n_sales,
           count(DISTINCT product_id) AS n_products, count(DISTINCT customer_id) AS n_customers,
           count(DISTINCT channel) AS n_channels, count(*) FILTER (discount_applied > 0) AS n_discounted,
           min(sale_date) AS first_date, max(sale_date) AS last_date, count(DISTINCT sale_date) AS n_days
    FROM sales_export
),
quotients AS (
    SELECT name, ${tenths}::DECIMAL(20,1) AS quotient
    FROM (
        SELECT unnest(['sale', 'customer', 'product', 'discounted']) AS name,
               unnest([n_rows, n_rows, n_rows, 100 * n_discounted]) AS part,
               unnest([n_sales, n_customers, n_products, n_rows]) AS whole
        FROM counts
    )
)
SELECT n_rows, 29 AS n_columns, n_items, n_sales, n_products, n_customers, n_channels,
       (SELECT quotient FROM quotients WHERE name = 'sale') AS items_per_sale,
       (SELECT quotient FROM quotients WHERE name = 'customer') AS rows_per_customer,
       (SELECT quotient FROM quotients WHERE name = 'product') AS rows_per_product,
       (SELECT count(*) FROM (${missing_values}))::INTEGER AS columns_with_nulls,
       (SELECT count(*) FROM (${product_consistency})) AS inconsistent_products,
       (SELECT count(*) FROM (${customer_consistency})) AS inconsistent_customers,
       n_discounted,
       (SELECT quotient FROM quotients WHERE name = 'discounted') AS discounted_pct,
       first_date, last_date, n_days
FROM counts
