SELECT sale_id, sale_date, customer_id, channel_name AS channel, channel_id, false AS is_new
FROM wh_sales LEFT JOIN wh_channels USING (channel_id)
UNION ALL
SELECT sale_id, sale_date, customer_id, channel, (SELECT min(channel_id) FROM wh_channels WHERE channel_name = channel),
       true
FROM sales_export ANTI JOIN wh_sales USING (sale_id)
WHERE sale_date IS NOT NULL AND sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_date, line_no) = 1
