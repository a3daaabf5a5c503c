-- The first five lines in the stated order, nulls first.
SELECT CAST(row_number() OVER w AS INTEGER) AS position, invoice, stock_code, description, quantity, invoice_ts,
       price, customer_id, country
FROM invoice_lines
WINDOW w AS (ORDER BY invoice_ts NULLS FIRST, invoice NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
             quantity NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST)
QUALIFY position <= 5
