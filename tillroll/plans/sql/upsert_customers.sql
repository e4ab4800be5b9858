WITH offers AS (FROM sales_export WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL),
latest AS (
    SELECT customer_id, [first_name, last_name, email] AS offered
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_date DESC, line_no) = 1
),
profiles AS (
    SELECT customer_id, [first_name, last_name, email] AS kept, gender,
           (SELECT label_text FROM wh_labels WHERE lookup_name = 'age_ranges' AND label_id = age_range_id) AS age_range,
           signup_date,
           (SELECT label_text FROM wh_labels WHERE lookup_name = 'countries' AND label_id = country_id) AS country
    FROM wh_customers
    UNION ALL
    SELECT customer_id, NULL, gender, age_range, signup_date, country
    FROM offers ANTI JOIN wh_customers USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, line_no) = 1
)
SELECT customer_id, coalesce(offered, kept)[1] AS first_name, coalesce(offered, kept)[2] AS last_name,
       coalesce(offered, kept)[3] AS email, gender, age_range, signup_date, country,
       CASE WHEN kept IS NULL THEN 'inserted' WHEN coalesce(offered, kept) IS DISTINCT FROM kept THEN 'updated'
            ELSE 'unchanged' END AS action
FROM profiles LEFT JOIN latest USING (customer_id)
