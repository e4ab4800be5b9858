WITH offers AS (
    SELECT sale_date, sale_id, line_no, customer_id,
           (SELECT min(channel_id) FROM wh_channels WHERE channel_name = channel) AS channel_id
    FROM sales_export
    WHERE sale_date IS NOT NULL AND sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date, sale_id ORDER BY line_no) = 1
)
SELECT *, channel_id IS NOT NULL AS resolved FROM offers
