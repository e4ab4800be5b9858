WITH lines AS (
    SELECT land.label_text AS country, age.label_text AS age_range, channel_name AS channel, customer_id,
           wh_sale_items.*
    FROM wh_sale_items
    JOIN wh_sales USING (sale_id)
    JOIN wh_channels USING (channel_id)
    JOIN wh_customers USING (customer_id)
    JOIN wh_labels land ON land.lookup_name = 'countries' AND land.label_id = country_id
    JOIN wh_labels age ON age.lookup_name = 'age_ranges' AND age.label_id = age_range_id
)
SELECT country, age_range, channel, count(DISTINCT customer_id) AS n_customers, count(DISTINCT sale_id) AS n_sales,
       count(*) AS n_items, sum(${amount})::DECIMAL(32,2) AS revenue
FROM lines
GROUP BY CUBE (country, age_range, channel)
HAVING n_items > 0
