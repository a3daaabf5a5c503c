-- Lines of one country by exact text.
SELECT * FROM invoice_lines WHERE country = 'United Kingdom'
