-- One clean description per stock code: the one on most lines, ties to the smallest.
WITH sold AS (
    SELECT upper(trim(regexp_replace(stock_code, '[ \t\n\v\f\r\x{85}\x{A0}\x{2028}\x{2029}]+', ' ', 'g'))) AS code,
           upper(trim(regexp_replace(description, '[ \t\n\v\f\r\x{85}\x{A0}\x{2028}\x{2029}]+', ' ', 'g'))) AS clean,
           description, quantity, price
    FROM invoice_lines WHERE coalesce(strpos(invoice, 'C'), 0) = 0 AND quantity > 0
),
texts AS (SELECT code, clean, count(*) AS n FROM sold WHERE clean <> '' GROUP BY code, clean),
best AS (SELECT code, clean FROM texts QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, clean) = 1)
SELECT s.code AS stock_code, any_value(b.clean) AS description, count(DISTINCT description) AS spellings, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(quantity AS DECIMAL(12, 0)) * CAST(price AS DECIMAL(18, 8))) AS DOUBLE) AS revenue
FROM sold s LEFT JOIN best b ON b.code = s.code GROUP BY s.code
