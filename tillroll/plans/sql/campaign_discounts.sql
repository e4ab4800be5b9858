WITH months AS (
    SELECT channel_name AS channel, date_trunc('month', sale_date)::DATE AS month_start, campaign_name,
           count(*) AS whole, 100 * count(*) FILTER (discount_applied > 0) AS part,
           sum(quantity * greatest(discount_applied, 0)::DECIMAL(22,2))::DECIMAL(32,2) AS discount_given,
           sum(if(discount_applied > 0, ${amount}, 0))::DECIMAL(32,2) AS discounted_revenue,
           sum(if(discount_applied > 0, 0, ${amount}))::DECIMAL(32,2) AS other_revenue
    FROM wh_sale_items JOIN wh_sales USING (sale_id) JOIN wh_channels USING (channel_id)
    GROUP BY ALL
)
SELECT channel, month_start, campaign_name, whole AS n_items, part // 100 AS n_discounted,
       ${tenths}::DECIMAL(4,1) AS discounted_pct, discount_given, discounted_revenue, other_revenue
FROM months
