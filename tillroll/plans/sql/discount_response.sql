WITH points AS (
    SELECT category_id, (discount_applied * 100)::BIGINT / (original_price * 100)::BIGINT AS x, quantity AS y
    FROM wh_sale_items JOIN wh_products USING (product_id)
    WHERE original_price > 0
)
SELECT category_id, count(*) AS n_items,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY category_id
