-- The lifetime-value job's four line filters.
SELECT * FROM invoice_lines
WHERE country = 'United Kingdom' AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
