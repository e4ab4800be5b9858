WITH sold AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, label_text AS category, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(${amount})::DECIMAL(32,2) AS revenue
    FROM wh_sale_items
    JOIN wh_sales USING (sale_id)
    JOIN wh_products USING (product_id)
    JOIN wh_labels ON lookup_name = 'categories' AND label_id = category_id
    GROUP BY ALL
)
SELECT month_start, category,
       row_number() OVER (PARTITION BY month_start, category ORDER BY revenue DESC, product_id)::INTEGER AS position,
       product_id, product_name, units, revenue
FROM sold
QUALIFY position <= 10
