WITH lines AS (
    SELECT kind.label_text AS category, maker.label_text AS brand, wh_sale_items.*, cost_price
    FROM wh_sale_items
    JOIN wh_products USING (product_id)
    JOIN wh_labels kind ON kind.lookup_name = 'categories' AND kind.label_id = category_id
    JOIN wh_labels maker ON maker.lookup_name = 'brands' AND maker.label_id = brand_id
)
SELECT (2 - grouping(category) - grouping(brand))::INTEGER AS level, category, brand, sum(quantity)::BIGINT AS units,
       sum(quantity * discount_applied::DECIMAL(22,2))::DECIMAL(32,2) AS discount_total,
       sum(${amount})::DECIMAL(32,2) AS revenue,
       sum(quantity * cost_price::DECIMAL(22,2))::DECIMAL(32,2) AS cost_total,
       (revenue - cost_total)::DECIMAL(32,2) AS margin,
       margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM lines
GROUP BY ROLLUP (category, brand)
HAVING count(*) > 0
