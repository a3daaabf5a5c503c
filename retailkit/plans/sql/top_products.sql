-- The five descriptions with the largest summed quantity on complete lines, cancellations included.
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, description) AS INTEGER) AS rank, description, quantity
FROM (SELECT description, sum(quantity) AS quantity FROM invoice_lines WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL GROUP BY description)
QUALIFY rank <= 5
