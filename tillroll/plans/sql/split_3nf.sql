WITH complete AS (
    FROM sales_export
    WHERE COLUMNS('^(item_id|sale_id|customer_id|product_id|channel|sale_date|product_name|quantity)\z') IS NOT NULL
),
i AS (FROM complete QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1),
s AS (FROM complete QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_no) = 1),
c AS (FROM complete QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1),
p AS (FROM complete QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1),
h AS (FROM complete QUALIFY row_number() OVER (PARTITION BY channel ORDER BY line_no) = 1)
SELECT i.item_id, s.sale_id, s.sale_date, c.customer_id, c.first_name, c.last_name, c.email, c.gender, c.age_range,
       c.signup_date, c.country, p.product_id, p.product_name, p.category, p.brand, p.color, p.size, p.catalog_price,
       p.cost_price, h.channel, h.channel_campaigns, i.quantity, i.original_price, i.discount_applied, i.discounted,
       i.discount_percent, i.unit_price, i.item_total, s.total_amount
FROM i
JOIN s ON s.sale_id = i.sale_id
JOIN p ON p.product_id = i.product_id
JOIN c ON c.customer_id = s.customer_id
JOIN h ON h.channel = s.channel
