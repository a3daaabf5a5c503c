-- Every line with its revenue, quantity times unit price.
SELECT *, CAST(quantity AS DOUBLE) * price AS total_price FROM invoice_lines
