WITH ${flat_export},
${faults},
${requests},
turns AS (
    SELECT target_date AS sale_date, min(turn) AS first_load, max(turn) AS last_load
    FROM (SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn FROM requests)
    GROUP BY target_date
),
accepted AS (FROM loadable JOIN turns USING (sale_date)),
${loaded_tables},
bought AS (
    SELECT customer_id, count(DISTINCT sale_id) AS n_sales, count(item_id) AS n_items, sum(${amount}) AS amount
    FROM sales LEFT JOIN sale_items USING (sale_id)
    GROUP BY customer_id
)
SELECT customer_id, first_name, last_name, email, gender,
       (SELECT label_text FROM labels WHERE lookup_name = 'age_ranges' AND label_id = age_range_id) AS age_range,
       signup_date,
       (SELECT label_text FROM labels WHERE lookup_name = 'countries' AND label_id = country_id) AS country,
       coalesce(n_sales, 0) AS n_sales, coalesce(n_items, 0) AS n_items,
       coalesce(amount, 0)::DECIMAL(32,2) AS total_amount
FROM customers LEFT JOIN bought USING (customer_id)
