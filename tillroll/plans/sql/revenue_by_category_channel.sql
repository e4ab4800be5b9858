WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY category, channel, sale_id) = 1 AS stands_for_sale
    FROM (${star_view}) JOIN (${sale_totals}) USING (sale_id)
)
SELECT category, channel, count(*) AS n_items, sum(quantity)::BIGINT AS units, count(DISTINCT sale_id) AS n_sales,
       sum(item_total)::DECIMAL(32,2) AS revenue,
       (sum(total_amount) FILTER (stands_for_sale))::DECIMAL(32,2) AS basket_revenue
FROM lines
GROUP BY ALL
