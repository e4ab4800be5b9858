${export_columns},
incoming AS (FROM sales_export),
malformed AS (SELECT 0 AS line_no, '' AS column_name WHERE false),
${cells}
