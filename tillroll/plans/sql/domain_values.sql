WITH ${category_values}
SELECT column_name, label_text, count(*) AS n_rows, count(*) OVER (PARTITION BY column_name) AS n_values,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label_text)::INTEGER AS position
FROM category_values
GROUP BY column_name, label_text
