WITH calendar AS (
    SELECT DISTINCT channel_name,
           unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM wh_sales))::DATE
               AS sale_date
    FROM wh_channels
),
traded AS (FROM wh_sales JOIN wh_channels USING (channel_id) LEFT JOIN wh_sale_items USING (sale_id)),
days AS (
    SELECT channel_name AS channel, sale_date, count(DISTINCT sale_id) AS n_sales,
           coalesce(sum(${amount}), 0)::DECIMAL(32,2) AS revenue
    FROM calendar LEFT JOIN traded USING (channel_name, sale_date)
    GROUP BY ALL
)
SELECT today.*,
       (sum(earlier.revenue) FILTER (today.sale_date - earlier.sale_date < 7))::DECIMAL(32,2) AS revenue_7d,
       (sum(earlier.revenue) FILTER (month(today.sale_date) = month(earlier.sale_date)))::DECIMAL(32,2)
           AS month_to_date,
       max(earlier.revenue) FILTER (today.sale_date - earlier.sale_date = 7) AS week_before
FROM days today
JOIN days earlier ON earlier.channel = today.channel AND today.sale_date - earlier.sale_date BETWEEN 0 AND 30
GROUP BY ALL
