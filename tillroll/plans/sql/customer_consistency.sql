FROM (
    SELECT customer_id, count(DISTINCT COLUMNS('^(gender|age_range|signup_date|country)\z')) AS "n_\1"
    FROM sales_export
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
WHERE greatest(n_gender, n_age_range, n_signup_date, n_country) > 1
