-- The export's columns and what the warehouse demands of them. `first_row_of` names the key on whose first row of
-- a day alone a fault blocks.
export_columns(position, column_name, column_type, required, max_length, first_row_of) AS (VALUES
    (1, 'item_id', 'bigint', true, NULL, NULL),
    (2, 'sale_id', 'bigint', true, NULL, NULL),
    (3, 'sale_date', 'date', true, NULL, NULL),
    (4, 'customer_id', 'bigint', true, NULL, NULL),
    (5, 'first_name', 'string', false, 100, 'customer_id'),
    (6, 'last_name', 'string', false, 100, 'customer_id'),
    (7, 'email', 'string', false, 255, 'customer_id'),
    (8, 'gender', 'string', false, NULL, 'customer_id'),
    (9, 'age_range', 'string', true, 20, NULL),
    (10, 'signup_date', 'date', false, NULL, 'customer_id'),
    (11, 'country', 'string', true, 100, NULL),
    (12, 'product_id', 'bigint', true, NULL, NULL),
    (13, 'product_name', 'string', true, 255, 'product_id'),
    (14, 'category', 'string', true, 100, NULL),
    (15, 'brand', 'string', true, 100, NULL),
    (16, 'color', 'string', true, 50, NULL),
    (17, 'size', 'string', true, 10, NULL),
    (18, 'catalog_price', 'decimal(10,2)', true, NULL, 'product_id'),
    (19, 'cost_price', 'decimal(10,2)', true, NULL, 'product_id'),
    (20, 'channel', 'string', true, 50, NULL),
    (21, 'channel_campaigns', 'string', false, 100, NULL),
    (22, 'quantity', 'int', true, NULL, NULL),
    (23, 'original_price', 'decimal(10,2)', true, NULL, NULL),
    (24, 'discount_applied', 'decimal(10,2)', false, NULL, NULL),
    (25, 'discounted', 'int', false, NULL, NULL),
    (26, 'discount_percent', 'string', false, NULL, NULL),
    (27, 'unit_price', 'decimal(10,2)', false, NULL, NULL),
    (28, 'item_total', 'decimal(10,2)', false, NULL, NULL),
    (29, 'total_amount', 'decimal(10,2)', false, NULL, NULL)
),
-- The eleven tables, each with the export column that identifies its rows.
warehouse_tables(table_name, column_name, holds_labels) AS (VALUES
    ('countries', 'country', true), ('categories', 'category', true), ('brands', 'brand', true),
    ('colors', 'color', true), ('sizes', 'size', true), ('age_ranges', 'age_range', true),
    ('channels', 'channel', true), ('customers', 'customer_id', false), ('products', 'product_id', false),
    ('sales', 'sale_id', false), ('sale_items', 'item_id', false)
)
