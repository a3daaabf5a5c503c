-- Every description ranked by summed quantity on complete lines.
SELECT description, quantity, lines, row_number() OVER (ORDER BY quantity DESC, description) AS rank
FROM (
    SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines
    FROM invoice_lines WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL GROUP BY description
)
