SELECT row_number() OVER (ORDER BY line_no)::INTEGER AS position, * FROM sales_export QUALIFY position <= 5
