-- Lines with a positive quantity.
SELECT * FROM invoice_lines WHERE quantity > 0
