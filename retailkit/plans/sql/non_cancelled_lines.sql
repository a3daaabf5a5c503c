-- Lines whose invoice text has no capital C; lines without an invoice stay.
SELECT * FROM invoice_lines WHERE invoice IS NULL OR strpos(invoice, 'C') = 0
