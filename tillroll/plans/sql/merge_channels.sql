WITH offers AS (FROM sales_export WHERE sale_date IS NOT NULL AND channel IS NOT NULL),
unseen AS (
    FROM offers ANTI JOIN wh_channels ON channel = channel_name
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY sale_date, line_no) = 1
),
merged AS (
    SELECT channel_name, campaign_name, channel_id, channel_id AS stored_id
    FROM wh_channels
    QUALIFY row_number() OVER (PARTITION BY channel_name ORDER BY channel_id) = 1
    UNION ALL
    SELECT channel, channel_campaigns,
           (SELECT coalesce(max(channel_id), 0) FROM wh_channels) + row_number() OVER (ORDER BY sale_date, line_no),
           NULL
    FROM unseen
)
SELECT *, row_number() OVER (ORDER BY channel_id) AS id_rank,
       (SELECT count(*) FROM offers WHERE channel = channel_name AND channel_campaigns IS DISTINCT FROM campaign_name)
           AS n_other_campaign
FROM merged
