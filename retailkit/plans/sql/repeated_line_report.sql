-- Rows beyond the first of each exact repeat, and repeated row groups, per country.
SELECT country, CAST(sum(copies - 1) AS BIGINT) AS extra_rows, count(*) AS groups
FROM (
    SELECT country, count(*) AS copies FROM invoice_lines
    GROUP BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
    HAVING count(*) > 1
)
GROUP BY country
