WITH ${flat_export},
${faults},
accepted AS (SELECT *, sale_date AS first_load, sale_date AS last_load FROM incoming ANTI JOIN faults USING (line_no)),
${loaded_tables},
outcomes AS (
    SELECT line_no, item_id, CASE
        WHEN item_id IN (SELECT item_id FROM wh_sale_items) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY item_id ORDER BY sale_date, line_no) = 1 THEN 'inserted'
        ELSE 'repeat'
    END AS outcome
    FROM accepted
)
SELECT line_no, item_id, 0 AS n_faults, outcome, sale_date, customer_id, (${amount})::DECIMAL(22,2) AS item_total
FROM outcomes JOIN sale_items USING (item_id) LEFT JOIN sales USING (sale_id)
UNION ALL
SELECT line_no, item_id, count(*)::INTEGER, 'quarantined', NULL, NULL, NULL
FROM faults JOIN incoming USING (line_no)
GROUP BY line_no, item_id
