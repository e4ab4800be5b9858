WITH RECURSIVE members AS (SELECT DISTINCT sale_id, product_id FROM wh_sale_items),
held(sale_id, products) AS (
    SELECT sale_id, [product_id] FROM members
    UNION ALL
    SELECT sale_id, list_append(products, product_id)
    FROM held JOIN members USING (sale_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 5
),
frequent AS (SELECT products, count(*) AS n_sales FROM held WHERE len(products) > 1 GROUP BY products),
contained AS (
    SELECT [product FOR product IN products IF product != left_out]
    FROM (SELECT products, unnest(products) AS left_out FROM frequent)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, n_sales,
       products NOT IN (FROM contained) AS maximal
FROM frequent
