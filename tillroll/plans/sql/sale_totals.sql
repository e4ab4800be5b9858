SELECT sale_id, sum(${amount})::DECIMAL(32,2) AS total_amount FROM wh_sale_items GROUP BY sale_id
