WITH offers AS (
    SELECT sale_date, customer_id, line_no, first_name, last_name, email, gender,
           (SELECT min(label_id) FROM wh_labels WHERE lookup_name = 'age_ranges' AND label_text = age_range)
               AS age_range_id,
           signup_date,
           (SELECT min(label_id) FROM wh_labels WHERE lookup_name = 'countries' AND label_text = country) AS country_id
    FROM sales_export
    WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date, customer_id ORDER BY line_no) = 1
)
SELECT *, age_range_id IS NOT NULL AND country_id IS NOT NULL AS resolved FROM offers
