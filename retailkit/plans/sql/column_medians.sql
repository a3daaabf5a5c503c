-- Exact median unit price and quantity over all lines.
SELECT CAST(quantile_cont(price, 0.5) AS DOUBLE) AS price_median,
       CAST(quantile_cont(quantity, 0.5) AS DOUBLE) AS quantity_median
FROM invoice_lines
