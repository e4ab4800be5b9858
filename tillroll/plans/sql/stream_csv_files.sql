WITH ${csv_records}
SELECT *, CASE WHEN n_corrupt > 0 OR n_bad_dates > 0 THEN 'unreadable' ELSE 'staged' END AS status,
       CASE WHEN status = 'staged' THEN n_records ELSE 0 END AS n_staged
FROM files
