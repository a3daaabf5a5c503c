-- Missing values per column.
SELECT 'invoice' AS column_name, count(*) FILTER (WHERE invoice IS NULL) AS nulls FROM invoice_lines
UNION ALL SELECT 'stock_code', count(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM invoice_lines
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
UNION ALL SELECT 'invoice_ts', count(*) FILTER (WHERE invoice_ts IS NULL) FROM invoice_lines
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM invoice_lines
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM invoice_lines
