WITH ${category_values},
shares AS (
    SELECT column_name, date_trunc('month', sale_date)::DATE AS month_start, label_text, count(*) AS n,
           n / sum(n) OVER (PARTITION BY column_name, month_start) AS share,
           month_start = min(month_start) OVER (PARTITION BY column_name, label_text) AS is_new
    FROM category_values JOIN incoming USING (line_no)
    WHERE sale_date IS NOT NULL
    GROUP BY column_name, month_start, label_text
),
previous AS (
    SELECT column_name, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, label_text, share AS old_share
    FROM shares
)
SELECT column_name, month_start, sum(n)::BIGINT AS n_rows, count(n) AS n_values,
       count(*) FILTER (is_new) AS n_new_values,
       CASE WHEN count(old_share) > 0 THEN sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 END AS shift
FROM shares FULL JOIN previous USING (column_name, month_start, label_text)
GROUP BY column_name, month_start
HAVING n_values > 0
