-- The columns of the eleven tables, and all `table_cells` as text.
table_columns AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position
    FROM (VALUES
        ('countries', ['country_id', 'country_name']),
        ('categories', ['category_id', 'category_name']),
        ('brands', ['brand_id', 'brand_name']),
        ('colors', ['color_id', 'color_name']),
        ('sizes', ['size_id', 'size_label']),
        ('age_ranges', ['age_range_id', 'age_range_label']),
        ('channels', ['channel_id', 'channel_name', 'campaign_name']),
        ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'gender', 'age_range_id', 'signup_date',
                       'country_id']),
        ('products', ['product_id', 'product_name', 'category_id', 'brand_id', 'color_id', 'size_id', 'catalog_price',
                      'cost_price']),
        ('sales', ['sale_id', 'sale_date', 'customer_id', 'channel_id']),
        ('sale_items', ['item_id', 'sale_id', 'product_id', 'quantity', 'original_price', 'discount_applied'])
    ) declared(table_name, names)
),
table_cells AS (
    SELECT table_name, column_name, position, texts[position] AS cell_text
    FROM (
        SELECT lookup_name AS table_name, [label_id::VARCHAR, label_text] AS texts FROM labels
        UNION ALL SELECT 'channels', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM channels
        UNION ALL SELECT 'customers', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM customers
        UNION ALL SELECT 'products', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM products
        UNION ALL SELECT 'sales', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM sales
        UNION ALL SELECT 'sale_items', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM sale_items
    )
    JOIN table_columns USING (table_name)
)
