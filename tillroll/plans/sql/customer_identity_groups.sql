WITH RECURSIVE accounts AS (
    SELECT customer_id, country_id, lower(trim(COLUMNS('first_name|last_name|email'), ' ')) FROM wh_customers
),
links AS (
    SELECT a.customer_id, b.customer_id AS other_id
    FROM accounts a JOIN accounts b USING (email)
    WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (first_name, last_name, country_id)
    WHERE first_name != '' AND last_name != ''
),
reached(start_id, customer_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT start_id, other_id FROM reached JOIN links USING (customer_id)
)
SELECT customer_id, min(start_id) AS person_id, count(*) AS n_accounts FROM reached GROUP BY customer_id
