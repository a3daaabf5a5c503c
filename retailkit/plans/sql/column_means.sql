-- Mean unit price and quantity over all lines, nulls skipped.
SELECT avg(price) AS price_mean, avg(CAST(quantity AS DOUBLE)) AS quantity_mean FROM invoice_lines
