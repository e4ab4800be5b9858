WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM wh_customers
    WHERE signup_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention,
       coalesce(sum(${amount}), 0)::DECIMAL(32,2) AS revenue
FROM members JOIN wh_sales USING (customer_id) LEFT JOIN wh_sale_items USING (sale_id)
GROUP BY cohort_month, months_since, cohort_size
