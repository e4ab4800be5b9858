requests AS (
    SELECT request_id, requested_at,
           coalesce(ingestion_date, CASE WHEN entry_point = 'scheduler' THEN '20250616' END) AS argument,
           CASE WHEN regexp_full_match(argument, '[0-9]{8}') AND argument NOT LIKE '0000%'
               THEN TRY_CAST(concat_ws('-', argument[:4], argument[5:6], argument[7:]) AS DATE)
           END AS target_date
    FROM ingest_requests
)
