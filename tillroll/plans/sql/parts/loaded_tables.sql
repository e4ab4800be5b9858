-- The tables after loading the `accepted` rows, whose `first_load` and `last_load` order their loads among all.
-- `added_by` is the load that inserted a row.
offered AS (
    SELECT * REPLACE (
        first_name[:100] AS first_name, last_name[:100] AS last_name, email[:255] AS email, age_range[:20] AS age_range,
        country[:100] AS country, product_name[:255] AS product_name, category[:100] AS category, brand[:100] AS brand,
        color[:50] AS color, size[:10] AS size, channel[:50] AS channel, channel_campaigns[:100] AS channel_campaigns,
        coalesce(discount_applied, 0.00) AS discount_applied
    )
    FROM accepted
),
offered_labels AS (
    SELECT table_name AS lookup_name, label_text, min(first_load) AS added_by
    FROM (UNPIVOT offered ON country, category, brand, color, size, age_range INTO NAME column_name VALUE label_text)
    JOIN warehouse_tables USING (column_name)
    GROUP BY ALL
),
labels AS MATERIALIZED (
    SELECT *, NULL AS added_by FROM wh_labels
    UNION ALL
    SELECT 1e18::BIGINT + row_number() OVER (), *
    FROM offered_labels ANTI JOIN wh_labels USING (lookup_name, label_text)
),
label_ids AS (SELECT lookup_name, label_text, min(label_id) AS id FROM labels GROUP BY ALL),
channels AS MATERIALIZED (
    SELECT *, NULL AS added_by FROM wh_channels
    UNION ALL
    SELECT 1e18::BIGINT + line_no, channel, channel_campaigns, first_load
    FROM offered ANTI JOIN wh_channels ON channel = channel_name
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY first_load, line_no) = 1
),
inserted_customers AS (
    SELECT *, NULL AS added_by FROM wh_customers
    UNION ALL
    SELECT customer_id, first_name, last_name, email, gender,
           (SELECT id FROM label_ids WHERE lookup_name = 'age_ranges' AND label_text = age_range),
           signup_date,
           (SELECT id FROM label_ids WHERE lookup_name = 'countries' AND label_text = country),
           first_load
    FROM offered ANTI JOIN wh_customers USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_load, line_no) = 1
),
contacts AS (FROM offered QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_load DESC, line_no) = 1),
customers AS (
    FROM inserted_customers ANTI JOIN contacts USING (customer_id)
    UNION ALL
    SELECT c.* REPLACE (n.first_name AS first_name, n.last_name AS last_name, n.email AS email)
    FROM inserted_customers c JOIN contacts n ON c.customer_id = n.customer_id
),
products AS (
    SELECT *, NULL AS added_by FROM wh_products
    UNION ALL
    SELECT product_id, product_name,
           (SELECT id FROM label_ids WHERE lookup_name = 'categories' AND label_text = category),
           (SELECT id FROM label_ids WHERE lookup_name = 'brands' AND label_text = brand),
           (SELECT id FROM label_ids WHERE lookup_name = 'colors' AND label_text = color),
           (SELECT id FROM label_ids WHERE lookup_name = 'sizes' AND label_text = size),
           catalog_price, cost_price, first_load
    FROM offered ANTI JOIN wh_products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY first_load, line_no) = 1
),
sales AS (
    SELECT *, NULL AS added_by FROM wh_sales
    UNION ALL
    SELECT sale_id, sale_date, customer_id, (SELECT min(channel_id) FROM channels WHERE channel_name = channel),
           first_load
    FROM offered ANTI JOIN wh_sales USING (sale_id)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY first_load, line_no) = 1
),
sale_items AS (
    SELECT *, NULL AS added_by FROM wh_sale_items
    UNION ALL
    SELECT item_id, sale_id, product_id, quantity, original_price, discount_applied, first_load
    FROM offered ANTI JOIN wh_sale_items USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY first_load, line_no) = 1
),
table_rows(table_name, added_by) AS (
    SELECT lookup_name, added_by FROM labels
    UNION ALL SELECT 'channels', added_by FROM channels
    UNION ALL SELECT 'customers', added_by FROM customers
    UNION ALL SELECT 'products', added_by FROM products
    UNION ALL SELECT 'sales', added_by FROM sales
    UNION ALL SELECT 'sale_items', added_by FROM sale_items
)
